-- The prediction of the table models on each row of the table history; null if an input is.
WITH inputs AS (
    SELECT series_id, model_version, intercept, unnest(model_inputs, recursive := true) FROM models
), features AS (
    UNPIVOT (
        SELECT series_id, value_date, COLUMNS(* EXCLUDE (series_id, value_date))::DOUBLE FROM ({{_history_features}})
    )
    ON COLUMNS(* EXCLUDE (series_id, value_date)) INTO NAME feature VALUE amount
)
SELECT series_id, value_date, model_version,
    if(count(amount) = count(*), intercept + sum(weight * amount), NULL) AS prediction, balance
FROM history
JOIN inputs USING (series_id)
LEFT JOIN features USING (series_id, value_date, feature)
GROUP BY series_id, value_date, model_version, intercept, balance
