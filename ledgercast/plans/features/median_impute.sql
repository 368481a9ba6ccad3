WITH parted AS (
    SELECT *, row_number() OVER (w ORDER BY value_date) <= greatest(1, count(*) OVER w * 4 // 5) AS is_train
    FROM ({{_measures}})
    WHERE ordinal >= 3
    WINDOW w AS (PARTITION BY series_id, ordinal)
), filled AS (
    SELECT series_id, value_date, is_train, ordinal, amount AS given,
        coalesce(amount, median(amount) FILTER (is_train) OVER (PARTITION BY series_id, ordinal)) AS amount
    FROM parted
)
SELECT series_id, value_date, is_train, {{_predictor_columns}}, (count(amount) - count(given))::INT AS n_filled
FROM filled
GROUP BY series_id, value_date, is_train
