"""Market analytics: candles, event-driven bars, volume profiles and cross-market prices."""
