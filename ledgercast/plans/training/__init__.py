"""Model training and evaluation, from a single fit to the scheduled end-to-end workflows."""
