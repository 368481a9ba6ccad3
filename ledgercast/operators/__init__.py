"""DataFrame transformations. Missing numeric values must be represented as null, not NaN."""
