"""Feature selection: filters, nearest-neighbour information measures, model-based selectors and stability."""
