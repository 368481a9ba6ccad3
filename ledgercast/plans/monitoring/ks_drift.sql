WITH sides AS (SELECT {'series_id': series_id, 'column_name': column_name} AS scope, * FROM ({{_measures}}))
SELECT scope.*, n_baseline, n_current, ks_statistic,
    CASE WHEN z < 0.2 THEN 1
        WHEN z >= 0.2 THEN least(1, 2 * list_sum([pow(-1, j - 1) * exp(-2 * j * j * z * z) FOR j IN range(1, 101)]))
    END AS p_value
FROM (
    SELECT *, ks_statistic * sqrt(n_baseline * n_current / greatest(n_baseline + n_current, 1)) AS z
    FROM ({{_ks_statistic}})
)
