WITH tomorrow AS (
    SELECT series_id, max(value_date) + 1 AS value_date FROM ledger_days GROUP BY series_id
), history AS (SELECT * FROM ({{_ledger}}) UNION ALL BY NAME SELECT * FROM tomorrow), models AS ({{_serving}})
SELECT series_id, value_date AS forecast_date, model_version, prediction,
    CASE WHEN model_version IS NULL THEN 'no_model' WHEN prediction IS NULL THEN 'short_history' END AS error
FROM tomorrow LEFT JOIN ({{_predicted_history}}) USING (series_id, value_date)
