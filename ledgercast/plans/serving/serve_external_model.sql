WITH tomorrow AS (
    SELECT series_id, max(value_date) + 1 AS value_date FROM ledger_days GROUP BY series_id
), history AS (SELECT * FROM ({{_ledger}}) UNION ALL BY NAME SELECT * FROM tomorrow), models AS ({{_serving}}),
both_models AS (
    SELECT series_id, value_date, described.balance, model_version, prediction AS incumbent,
        if(target_rolling_mean_30 IS NULL, NULL,
            list_sort([target_lag_7, target_rolling_mean_7, target_rolling_mean_30])[2]) AS candidate
    FROM ({{_history_features}}) AS described
    LEFT JOIN ({{_predicted_history}}) USING (series_id, value_date)
), latest_days AS (
    SELECT * FROM both_models WHERE balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value_date)
        > greatest(1, floor(count(*) OVER (PARTITION BY series_id) * 0.8::DOUBLE))
), errors AS (
    SELECT series_id, count(*) AS n_paired, avg(abs(balance - candidate)) AS candidate_mae,
        avg(abs(balance - incumbent)) AS incumbent_mae
    FROM latest_days
    WHERE candidate IS NOT NULL AND incumbent IS NOT NULL
    GROUP BY series_id
), verdicts AS (
    SELECT *, coalesce(n_paired, 0) AS n_days,
        CASE WHEN model_version IS NULL THEN 'no_incumbent' WHEN n_days < 5 THEN 'too_few_days'
            WHEN candidate_mae <= incumbent_mae THEN 'new_model_better' ELSE 'new_model_not_better' END AS reason,
        reason IN ('no_incumbent', 'new_model_better') AS promote
    FROM tomorrow
    JOIN both_models USING (series_id, value_date)
    LEFT JOIN errors USING (series_id)
    LEFT JOIN (SELECT series_id, max(model_version) AS highest FROM model_versions GROUP BY series_id) USING (series_id)
)
SELECT series_id, n_days, candidate_mae, incumbent_mae, promote, reason,
    if(promote, coalesce(highest, 0) + 1, model_version) AS model_version, value_date AS forecast_date,
    if(promote, candidate, incumbent) AS prediction, if(prediction IS NULL, 'short_history', NULL) AS error
FROM verdicts
