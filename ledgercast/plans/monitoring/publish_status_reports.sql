SELECT series_id, report_date, count(*) AS n_reports,
    CASE WHEN bool_or(report_status = 'critical') THEN 'critical' WHEN bool_or(report_status = 'warning') THEN 'warning'
        ELSE 'ok' END AS status,
    coalesce(bool_or(need_retrain), false) AS need_retrain,
    coalesce(array_to_string([r FOR r IN list_sort(list_distinct(flatten(list(reasons)))) IF r <> ''], ','), '')
        AS reasons,
    strftime(max(created_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS created_at_text
FROM ({{_latest_reports}})
GROUP BY series_id, report_date
