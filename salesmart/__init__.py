"""A dimensional sales warehouse on Spark: staging, quality, dimensions, facts, mart and reports."""

__version__ = "0.1.0"
