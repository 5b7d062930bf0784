"""Analyst-facing data mart: business views, materialized rollups and ad hoc queries."""
