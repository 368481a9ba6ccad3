WITH moments AS (
    SELECT series_id, column_name,
        count(amount) FILTER (NOT is_current) AS n_baseline, count(amount) FILTER (is_current) AS n_current,
        favg(amount) FILTER (NOT is_current) AS baseline_mean, favg(amount) FILTER (is_current) AS current_mean,
        stddev_samp(amount) FILTER (NOT is_current) AS baseline_std,
        stddev_samp(amount) FILTER (is_current) AS current_std
    FROM ({{_measures}})
    GROUP BY series_id, column_name
)
SELECT *,
    if(n_baseline >= 2, abs(current_mean - baseline_mean) / greatest(baseline_std, 1e-6), NULL) AS mean_shift,
    if(n_baseline >= 2, current_std / greatest(baseline_std, 1e-6), NULL) AS std_ratio,
    coalesce(mean_shift >= 3, false) AS shifted
FROM moments
