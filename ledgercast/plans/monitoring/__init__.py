"""Production monitoring of data and predictions, and retraining decisions."""
