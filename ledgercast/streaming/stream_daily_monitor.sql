WITH served AS ({{_served}}), daily AS (
    SELECT series_id, log_date, count(prediction) AS n_predictions, count(*) - count(prediction) AS n_missing,
        avg(prediction) AS mean_prediction, if(n_predictions = 1, 0, stddev_samp(prediction)) AS std_prediction
    FROM served
    GROUP BY series_id, log_date
), sides AS (
    SELECT {'series_id': series_id, 'log_date': log_date} AS scope, true AS is_current, prediction AS amount FROM served
    UNION ALL
    SELECT {'series_id': series_id, 'log_date': log_date}, false, prediction
    FROM daily JOIN baseline_predictions USING (series_id)
    WHERE isfinite(prediction)
)
SELECT daily.*, psi
FROM daily
JOIN (SELECT scope.*, if(n_deciles >= 3, psi, NULL) AS psi FROM ({{_stability_index}})) USING (series_id, log_date)
