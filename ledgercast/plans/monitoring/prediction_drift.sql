WITH sides AS (SELECT series_id AS scope, * FROM ({{_prediction_sides}}))
SELECT scope AS series_id, n_baseline, n_current, psi, status
FROM ({{_stability_index}})
WHERE scope IN (SELECT series_id FROM prediction_log)
