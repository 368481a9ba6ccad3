-- Category shares of a table named both_sides.
WITH counts AS (
    SELECT series_id, column_name, category, count(*) FILTER (NOT is_current) AS b, count(*) FILTER (is_current) AS c,
        sum(b) OVER w AS nb, sum(c) OVER w AS nc
    FROM (SELECT *, unnest(['channel', 'desk']) AS column_name, unnest([channel, desk]) AS category FROM both_sides)
    GROUP BY series_id, column_name, category
    WINDOW w AS (PARTITION BY series_id, column_name)
)
SELECT series_id, column_name, category, b / nb AS baseline_share, c / nc AS current_share,
    abs(b / nb - c / nc) AS share_delta, max(share_delta) OVER w AS max_share_delta,
    if(bool_or(5 * abs(b * nc - c * nb) >= nb * nc) OVER w, 'warning', 'ok') AS status
FROM counts
WHERE nb > 0 AND nc > 0 AND category IS NOT NULL
WINDOW w AS (PARTITION BY series_id, column_name)
