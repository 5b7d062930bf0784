"""Warehouse integrity checks and reconciliation against the staged data."""
