"""Spark SQL expression builders for parsing, dates and measures."""
