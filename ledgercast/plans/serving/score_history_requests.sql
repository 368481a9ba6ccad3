WITH calls AS (
    SELECT DISTINCT *, NULL::BIGINT AS known_until FROM score_requests WHERE endpoint = '/predict'
), resolved AS (
    SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$.records[*]') AS sent FROM ({{_resolved}})
), records AS (
    SELECT request_id, place, json_type(record) = 'OBJECT' AS is_object,
        if(regexp_full_match(record ->> 'date', '\d{4}-\d\d-\d\d'), try_cast(record ->> 'date' AS DATE), NULL) AS dated,
        try_cast(record ->> 'balance' AS DOUBLE) AS balance
    FROM (SELECT request_id, unnest(sent) AS record, generate_subscripts(sent, 1) AS place FROM resolved)
), histories AS (
    SELECT request_id, bool_and(is_object) AS all_objects, max(dated) AS last_date,
        bool_and(dated IS NOT NULL AND coalesce(isfinite(balance), false)) AS all_valid,
        list(balance ORDER BY dated DESC, place DESC)[2:] AS earlier
    FROM records
    GROUP BY request_id
), inputs AS (
    SELECT request_id, weight, try_cast(string_split(feature, '_')[-1] AS INT) AS k,
        CASE WHEN len(earlier) < k THEN NULL
            WHEN feature LIKE 'target_lag%' THEN earlier[k]
            WHEN feature LIKE 'target_rolling_mean%' THEN list_avg(earlier[1:k])
            WHEN feature LIKE 'target_rolling_std%' THEN list_stddev_samp(earlier[1:k])
            WHEN feature = 'day_of_week' THEN isodow(last_date) - 1
            WHEN feature = 'day_of_month' THEN day(last_date)
            WHEN feature = 'month' THEN month(last_date)
            WHEN feature = 'quarter' THEN quarter(last_date)
            WHEN feature = 'is_month_start' THEN (day(last_date) = 1)::INT
            WHEN feature = 'is_month_end' THEN (day(last_date + 1) = 1)::INT
        END AS amount
    FROM (SELECT request_id, unnest(model_inputs, recursive := true) FROM resolved)
    JOIN histories USING (request_id)
    WHERE all_valid
), sums AS (
    SELECT request_id, if(count(amount) = count(*), sum(weight * amount), NULL) AS total FROM inputs GROUP BY request_id
)
SELECT request_id, series_id, model_version, if(total IS NULL, NULL, last_date) AS forecast_date,
    intercept + total AS prediction,
    CASE WHEN model_version IS NULL THEN 'no_model' WHEN all_objects IS NOT TRUE THEN 'bad_payload'
        WHEN NOT all_valid THEN 'bad_record' WHEN total IS NULL THEN 'short_history' END AS error
FROM resolved LEFT JOIN histories USING (request_id) LEFT JOIN sums USING (request_id)
