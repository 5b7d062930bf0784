"""Segmentation, forecasting and other models built on the star schema."""
