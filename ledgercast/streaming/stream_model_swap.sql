WITH history AS ({{_ledger}}), changes AS ({{champion_history}}), served AS (
    SELECT h.series_id, value_date, max_by(model_version, change_no) AS model_version
    FROM history h
    LEFT JOIN changes c ON c.series_id = h.series_id AND changed_at <= value_date::TIMESTAMP
    GROUP BY h.series_id, value_date
), inputs AS (
    SELECT series_id, model_version, intercept, unnest(model_inputs, recursive := true)
    FROM (
        SELECT * FROM model_versions
        QUALIFY row_number() OVER (PARTITION BY series_id, model_version ORDER BY run_id DESC) = 1
    )
), features AS (
    UNPIVOT (
        SELECT series_id, value_date, COLUMNS(* EXCLUDE (series_id, value_date))::DOUBLE FROM ({{_history_features}})
    )
    ON COLUMNS(* EXCLUDE (series_id, value_date)) INTO NAME feature VALUE amount
)
SELECT series_id, value_date, model_version,
    max(('0' || regexp_extract(feature, '[0-9]+$'))::INT) AS lookback,
    if(count(amount) = count(*), intercept + sum(weight * amount), NULL) AS prediction,
    CASE WHEN model_version IS NULL THEN 'no_model' WHEN count(amount) < count(*) THEN 'short_history' END AS error
FROM served
LEFT JOIN inputs USING (series_id, model_version)
LEFT JOIN features USING (series_id, value_date, feature)
GROUP BY series_id, value_date, model_version, intercept
