WITH calls AS (
    SELECT DISTINCT *, NULL::BIGINT AS known_until FROM score_requests WHERE endpoint = '/predict_from_features'
)
SELECT * EXCLUDE (log_date) FROM ({{_scored_features}})
