"""Models fitted to trade data: classification, forecasting, regression, clustering and a common factor model."""
