-- The balance and the predictors on each series' earlier labelled rows.
SELECT m.*
FROM ({{_measures}}) m
JOIN ({{_labelled}}) USING (series_id, value_date)
WHERE row_no <= greatest(1, n * 4 // 5) AND ordinal >= 2
