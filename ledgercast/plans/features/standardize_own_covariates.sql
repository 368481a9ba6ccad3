WITH scaled AS (
    SELECT series_id, value_date, ordinal,
        if(count(DISTINCT amount) OVER w > 2, (amount - avg(amount) OVER w) / stddev_pop(amount) OVER w, amount)
            AS amount
    FROM ({{_measures}})
    WINDOW w AS (PARTITION BY series_id, ordinal)
)
SELECT series_id, value_date, max(amount) FILTER (ordinal = 0) AS income, max(amount) FILTER (ordinal = 1) AS outcome,
    {{_predictor_columns}}
FROM scaled
GROUP BY series_id, value_date
