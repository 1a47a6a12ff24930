"""Statistical models for managing fieldwork: weights, forecasts, propensities, clusters and review scores."""
