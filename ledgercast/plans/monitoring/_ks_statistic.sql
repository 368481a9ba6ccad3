-- The two-sample Kolmogorov-Smirnov statistic of each scope in a table named sides.
SELECT scope, n_baseline, n_current,
    if(least(n_baseline, n_current) >= 2, max(abs(b / nullif(n_baseline, 0) - c / nullif(n_current, 0))), NULL)
        AS ks_statistic
FROM (
    SELECT scope,
        count(amount) FILTER (NOT is_current) OVER w AS n_baseline,
        count(amount) FILTER (is_current) OVER w AS n_current,
        count(amount) FILTER (NOT is_current) OVER (w ORDER BY amount) AS b,
        count(amount) FILTER (is_current) OVER (w ORDER BY amount) AS c
    FROM sides
    WINDOW w AS (PARTITION BY scope)
)
GROUP BY scope, n_baseline, n_current
