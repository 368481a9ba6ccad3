WITH cells AS (
    SELECT series_id, column_name, (amount + 0.0)::VARCHAR AS cell FROM ({{_measures}})
    UNION ALL
    SELECT series_id, unnest(['channel', 'desk']), unnest([channel, desk]) FROM ledger_days
)
SELECT series_id, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null, n_null / n_rows AS null_share,
    count(DISTINCT cell) AS n_distinct, 5 * n_null > 2 * n_rows AS high_missing, n_distinct <= 1 AS is_constant
FROM cells
GROUP BY series_id, column_name
