WITH calls AS (SELECT DISTINCT *, NULL::BIGINT AS known_until FROM score_requests)
SELECT request_id, series_id, model_version, run_id, resolved_by FROM ({{_resolved}})
