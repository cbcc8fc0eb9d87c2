"""Cumulative volume delta (CVD) analytics: variants, extrema and relationship to price."""
