WITH cells AS (SELECT *, series_id AS scope FROM ({{_early_cells}})), pairs AS ({{_correlations}}), profile AS (
    SELECT scope, ordinal, column_name, (count(*) - count(amount)) / count(*) AS missing_rate,
        count(DISTINCT amount) AS n_unique,
        CASE WHEN missing_rate > 0.4 THEN 'high_missing' WHEN n_unique < 2 THEN 'constant' END AS unfit
    FROM cells
    WHERE ordinal >= 3
    GROUP BY scope, ordinal, column_name
), fit AS (
    SELECT profile.scope, ordinal, correlation, coalesce(round(correlation, 9), -1) AS strength
    FROM profile JOIN pairs ON pairs.scope = profile.scope AND a = 2 AND b = ordinal
    WHERE unfit IS NULL
), meetings AS (
    SELECT pairs.scope, a, b, if(x.strength < y.strength, a, b) AS loser,
        row_number() OVER (PARTITION BY pairs.scope ORDER BY a, b) AS step
    FROM pairs
    JOIN fit x ON x.scope = pairs.scope AND x.ordinal = a
    JOIN fit y ON y.scope = pairs.scope AND y.ordinal = b
    WHERE pairs.correlation > 0.95
), assessed AS (
    SELECT *, coalesce(unfit, if(list_contains(losers, ordinal), 'high_correlation', NULL)) AS drop_reason
    FROM profile LEFT JOIN fit USING (scope, ordinal) LEFT JOIN ({{_pruning}}) USING (scope)
)
SELECT scope AS series_id, column_name AS feature, missing_rate, n_unique, correlation,
    drop_reason IS NULL AS selected, drop_reason
FROM assessed
