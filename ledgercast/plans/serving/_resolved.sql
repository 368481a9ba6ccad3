-- Each row of the table calls with the version that serves it, among those started by its known_until.
SELECT c.*, v.model_version, v.run_id, v.intercept, v.model_inputs,
    CASE WHEN v.run_id IS NULL THEN 'none' WHEN pinned_version IS NOT NULL THEN 'pinned'
        WHEN list_contains(aliases, model_alias) THEN 'alias' ELSE 'latest' END AS resolved_by
FROM calls c
LEFT JOIN model_versions v ON v.series_id = c.series_id
    AND v.model_version = coalesce(pinned_version, v.model_version) AND start_time <= coalesce(known_until, start_time)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY resolved_by = 'alias' DESC, v.model_version DESC) = 1
