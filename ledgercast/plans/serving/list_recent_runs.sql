SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY start_time DESC, run_id))::INT AS recency,
    run_id, run_name, run_status, epoch_ms(start_time) AS started_at, mae, rmse, model_type, model_version,
    coalesce(array_to_string(aliases, ','), '') AS aliases
FROM ({{_versions}})
QUALIFY recency <= 10
