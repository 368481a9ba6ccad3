WITH calls AS (
    SELECT DISTINCT *, epoch_us(received_at) // 1000 AS known_until
    FROM score_requests
    WHERE endpoint = '/predict_from_features'
)
SELECT * FROM ({{_scored_features}})
