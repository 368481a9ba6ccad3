"""Feature tables for training, inference and research, and their evaluation splits."""
