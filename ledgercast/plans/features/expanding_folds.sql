SELECT series_id, fold, value_date, if(row_no <= n - (5 - fold) * (n // 6), 'train', 'test') AS fold_role
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM ({{_labelled}}))
WHERE n >= 6 AND row_no <= n - (4 - fold) * (n // 6)
