WITH sides AS (SELECT 0 AS scope, * FROM ({{_prediction_sides}}))
SELECT n_baseline, n_current, psi, ks_statistic
FROM ({{_stability_index}}) JOIN ({{_ks_statistic}}) USING (scope, n_baseline, n_current)
