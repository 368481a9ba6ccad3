-- Absolute correlations between the columns of a long table named cells, within each scope.
SELECT x.scope, x.ordinal AS a, y.ordinal AS b, x.column_name AS column_a, y.column_name AS column_b,
    count(x.amount + y.amount) AS n_pairs,
    if(count(DISTINCT x.amount) FILTER (y.amount IS NOT NULL) > 1
        AND count(DISTINCT y.amount) FILTER (x.amount IS NOT NULL) > 1,
        abs(corr(x.amount, y.amount)), NULL) AS correlation
FROM cells x
JOIN cells y ON x.series_id = y.series_id AND x.value_date = y.value_date AND x.ordinal < y.ordinal
GROUP BY ALL
