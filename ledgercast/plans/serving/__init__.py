"""Model serving: the registry, promotions, request scoring and next-day forecasts."""
