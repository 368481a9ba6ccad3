SELECT log_date, count(*) AS n_rows, count(DISTINCT series_id) AS n_series, count(*) - count(prediction) AS n_missing,
    min(created_at) AT TIME ZONE 'UTC' AS first_at, max(created_at) AT TIME ZONE 'UTC' AS last_at,
    coalesce(sum(strlen(features)), 0)::BIGINT AS feature_bytes
FROM ({{_served}})
GROUP BY log_date
