-- Each logged prediction once.
SELECT DISTINCT prediction_id, series_id, created_at, (created_at AT TIME ZONE 'UTC')::DATE AS log_date, features,
    if(isfinite(prediction), prediction, NULL) AS prediction,
    if(isfinite(actual), actual, NULL) AS actual
FROM prediction_log
