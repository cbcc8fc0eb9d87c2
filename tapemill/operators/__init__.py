"""Reusable DataFrame transformations: bars, running totals, scores, as-of joins, medians and runs."""
