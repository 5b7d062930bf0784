"""Validation rules, cleansing, quarantine and the quality log."""
