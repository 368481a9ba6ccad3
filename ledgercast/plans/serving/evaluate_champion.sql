WITH history AS ({{_ledger}}), models AS (SELECT * FROM ({{_serving}}) WHERE is_champion)
SELECT series_id, model_version, count(*) AS n_rows, {{_errors}}, {{_r2}}
FROM (SELECT *, balance AS y, balance - prediction AS e FROM ({{_predicted_history}}))
WHERE e IS NOT NULL
GROUP BY series_id, model_version
