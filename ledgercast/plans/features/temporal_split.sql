SELECT series_id, value_date, row_no,
    CASE WHEN n = 1 THEN NULL WHEN row_no <= n * 4 // 5 THEN 'train' ELSE 'validation' END AS holdout,
    CASE WHEN n < 5 THEN NULL WHEN row_no > n - n // 5 THEN 'test' WHEN row_no > n - 2 * (n // 5) THEN 'validation'
        ELSE 'train' END AS split
FROM ({{_labelled}})
