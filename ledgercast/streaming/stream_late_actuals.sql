SELECT s.prediction_id, s.series_id, prediction, a.actual, reported_at AT TIME ZONE 'UTC' AS reported_at
FROM ({{_served}}) s
LEFT JOIN actuals a ON a.prediction_id = s.prediction_id AND isfinite(a.actual)
    AND a.reported_at BETWEEN created_at AND created_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY s.prediction_id ORDER BY a.reported_at DESC, a.actual DESC) = 1
