"""Detectors for trading patterns that distort the size tiers: order slicing and wash trading."""
