"""Models trained on trades: forecasts, clusters, factors, regimes and anomaly scores."""
