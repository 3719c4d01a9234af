"""Models fitted to measured temperatures: baselines, trends, forecasts and thermal regimes."""
