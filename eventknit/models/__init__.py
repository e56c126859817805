"""Models trained on historical traffic: forecasts, typical routes, log templates and outliers."""
