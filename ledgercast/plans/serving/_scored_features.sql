-- The prediction or error of each feature request in the table calls.
WITH resolved AS (
    SELECT *, if(json_valid(payload), payload, NULL) -> '$.features' AS sent FROM ({{_resolved}})
), inputs AS (
    SELECT request_id, weight, dtype, json_exists(sent, feature) AS present, sent ->> feature AS written,
        if(regexp_full_match(written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            try_cast(written AS DOUBLE), NULL) AS amount
    FROM (SELECT request_id, sent, unnest(model_inputs, recursive := true) FROM resolved)
), sums AS (
    SELECT request_id, bool_and(present) AS complete, bool_and(coalesce(isfinite(amount), false)) AS all_numbers,
        sum(weight * if(dtype = 'double', amount, trunc(amount))) AS total
    FROM inputs
    GROUP BY request_id
)
SELECT request_id, series_id, (received_at AT TIME ZONE 'UTC')::DATE AS log_date, model_version,
    if(error IS NULL, intercept + total, NULL) AS prediction, error
FROM (
    SELECT *,
        CASE WHEN model_version IS NULL THEN 'no_model'
            WHEN json_type(sent) IS DISTINCT FROM 'OBJECT' OR len(json_keys(sent)) = 0 THEN 'bad_payload'
            WHEN NOT complete THEN 'missing_feature'
            WHEN NOT all_numbers THEN 'bad_value'
        END AS error
    FROM resolved LEFT JOIN sums USING (request_id)
)
