WITH reports AS (
    SELECT prediction_id, actual AS reported
    FROM actuals
    WHERE isfinite(actual)
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY reported_at DESC, actual DESC) = 1
)
SELECT prediction_id, series_id, prediction, coalesce(s.actual, reported) AS actual,
    CASE WHEN s.actual IS NOT NULL THEN 'log' WHEN reported IS NOT NULL THEN 'reported' END AS actual_source,
    abs(coalesce(s.actual, reported) - prediction) AS abs_error
FROM ({{_served}}) s LEFT JOIN reports USING (prediction_id)
