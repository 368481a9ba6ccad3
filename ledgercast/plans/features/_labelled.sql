-- The ledger rows that have a balance, numbered within their series of n such rows.
SELECT *, row_number() OVER (w ORDER BY value_date) AS row_no, count(*) OVER w AS n
FROM ({{_ledger}})
WHERE balance IS NOT NULL
WINDOW w AS (PARTITION BY series_id)
