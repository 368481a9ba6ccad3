"""Ingestion of raw feeds, landed files, external downloads and the prediction log."""
