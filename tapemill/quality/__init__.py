"""Data quality checks for missing or late trades, type mismatches, price outliers and trades the main job drops."""
