WITH logged_days AS (
    SELECT series_id, log_date, bool_or(is_outlier) AS flagged,
        bool_and(flagged) OVER (PARTITION BY series_id ORDER BY log_date DESC) AS in_streak
    FROM ({{_outliers}})
    GROUP BY series_id, log_date
)
SELECT series_id, count(*)::INT AS observed_days, (count(*) FILTER (flagged))::INT AS anomaly_days,
    (count(*) FILTER (in_streak))::INT AS streak_days, streak_days >= 2 AS sustained
FROM logged_days
GROUP BY series_id
