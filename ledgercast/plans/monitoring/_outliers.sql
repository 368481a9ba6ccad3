-- Each logged prediction, and whether it lies outside its series' fences.
SELECT s.*,
    coalesce(q1 < q3 AND prediction NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9, false)
        AS is_outlier
FROM ({{_served}}) s
JOIN (
    SELECT series_id, quantile_cont(prediction, 0.25) AS q1, quantile_cont(prediction, 0.75) AS q3
    FROM ({{_served}})
    GROUP BY series_id
) USING (series_id)
