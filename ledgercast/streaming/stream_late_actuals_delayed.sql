WITH served AS (
    SELECT * FROM prediction_deliveries
    QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY delivered_at, delivery_id) = 1
)
SELECT s.forecast_id, series_id, created_at AT TIME ZONE 'UTC' AS created_at,
    if(isfinite(prediction), prediction, NULL) AS prediction, actual, reported_at AT TIME ZONE 'UTC' AS reported_at,
    if(actual IS NULL, NULL, greatest(s.delivered_at, a.delivered_at)) AT TIME ZONE 'UTC' AS known_at
FROM served s
LEFT JOIN actual_deliveries a ON a.forecast_id = s.forecast_id AND isfinite(actual)
    AND reported_at BETWEEN created_at AND created_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY s.forecast_id ORDER BY reported_at DESC, actual DESC, a.delivered_at) = 1
