WITH own AS (
    SELECT *,
        if(regexp_full_match(sent ->> '$.date', '\d{4}-\d\d-\d\d'), try_cast(sent ->> '$.date' AS DATE), NULL) AS dated
    FROM ({{_logged_objects}})
), sourced AS (
    SELECT *, count(dated) OVER (PARTITION BY series_id) > 0 AS self_dated FROM own
), reports AS (
    SELECT series_id, value_date, actual AS reported
    FROM actuals
    WHERE isfinite(actual) AND prediction_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, value_date ORDER BY reported_at DESC, actual DESC) = 1
)
SELECT prediction_id, s.series_id, if(self_dated, dated, log_date) AS monitoring_date,
    if(self_dated, 'features', 'created_at') AS date_source, prediction, coalesce(actual, reported) AS actual
FROM sourced s
LEFT JOIN reports r ON r.series_id = s.series_id AND value_date = if(self_dated, dated, log_date)
