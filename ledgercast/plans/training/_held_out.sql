-- Held-out forecasts that have both values.
SELECT series_id, value_date, prediction, actual AS y, actual - prediction AS e
FROM baseline_predictions
WHERE isfinite(prediction) AND isfinite(actual)
