-- The stability index of each scope in a table named sides, and how many distinct deciles its baseline has.
WITH samples AS (
    SELECT scope, min(amount) AS lowest, max(amount) AS highest,
        coalesce(list(amount ORDER BY amount) FILTER (NOT is_current AND amount IS NOT NULL), []) AS b,
        coalesce(list(amount) FILTER (is_current AND amount IS NOT NULL), []) AS c
    FROM sides
    GROUP BY scope
), ranked AS (
    SELECT *, list_sort(list_distinct([
        round(b[r // 10 + 1] + (b[(r + 9) // 10 + 1] - b[r // 10 + 1]) * (r % 10) / 10, 9)
        FOR r IN [k * (len(b) - 1) FOR k IN range(11)]
    ])) AS deciles
    FROM samples
), edged AS (
    SELECT *,
        if(len(deciles) >= 3, deciles, [round(lowest + (highest - lowest) * k / 10, 9) FOR k IN range(11)]) AS edges
    FROM ranked
), bins AS (
    SELECT scope, len(b) AS n_baseline, len(c) AS n_current, len(deciles) AS n_deciles,
        edges[i] AS low, edges[i + 1] AS high, i + 1 = len(edges) AS closed,
        len([1 FOR v IN b IF round(v, 9) >= low AND (round(v, 9) < high OR closed AND round(v, 9) = high)]) AS in_b,
        len([1 FOR v IN c IF round(v, 9) >= low AND (round(v, 9) < high OR closed AND round(v, 9) = high)]) AS in_c
    FROM (SELECT *, unnest(range(1, len(edges))) AS i FROM edged)
), shares AS (
    SELECT *, in_b / greatest(sum(in_b) OVER w, 1) AS b, in_c / greatest(sum(in_c) OVER w, 1) AS c
    FROM bins
    WINDOW w AS (PARTITION BY scope)
)
SELECT scope, n_baseline, n_current, n_deciles,
    if(least(n_baseline, n_current) >= 2, sum((c - b) * ln((c + 1e-6) / (b + 1e-6))), NULL) AS psi,
    if(psi IS NULL, NULL, 1 - sum(in_c) / n_current) AS out_of_range_share,
    CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.1 THEN 'warning' ELSE 'ok' END AS status
FROM shares
GROUP BY scope, n_baseline, n_current, n_deciles
