WITH blocks AS (
    SELECT *,
        least((row_number() OVER (w ORDER BY value_date) - 1) // greatest(10, count(*) OVER w // 3), 2)::INT + 1
            AS block_no
    FROM ({{_held_out}})
    WINDOW w AS (PARTITION BY series_id)
)
SELECT series_id, block_no, count(*) AS n_rows, min(value_date) AS start_date, max(value_date) AS end_date,
    {{_errors}}, {{_r2}}
FROM blocks
GROUP BY series_id, block_no
HAVING count(*) >= 10
