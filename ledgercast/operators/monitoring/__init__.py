"""Monitoring of data and predictions: quality, drift, anomalies, change points and retraining decisions."""
