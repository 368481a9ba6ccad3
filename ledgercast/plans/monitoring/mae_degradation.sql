WITH live AS (
    SELECT series_id, count(e) AS n_pairs, {{_errors}}
    FROM (SELECT series_id, actual AS y, actual - prediction AS e FROM ({{actuals_by_id}}))
    GROUP BY series_id
)
SELECT *, mae / nullif(baseline_mae, 0) AS mae_ratio, coalesce(mae_ratio >= 1.2, false) AS degraded
FROM live
LEFT JOIN (SELECT series_id, avg(abs(e)) AS baseline_mae FROM ({{_held_out}}) GROUP BY series_id) USING (series_id)
