"""Forecast model training, hyperparameter search, registration and inference."""
