"""Feature selection: per series using simple rules and information measures, or pooled using fitted models."""
