WITH history AS ({{_ledger}}), forecasts AS (
    SELECT series_id, target_rolling_mean_7 AS prediction, balance AS y, y - prediction AS e
    FROM ({{_history_features}})
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value_date) > 30
)
SELECT series_id, count(*) AS n_rows, {{_errors}}, sum({{_profit}}) AS profit
FROM forecasts
WHERE e IS NOT NULL
GROUP BY series_id
