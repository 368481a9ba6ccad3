WITH cells AS (SELECT *, 0 AS scope FROM ({{_early_cells}})), pairs AS ({{_correlations}}), fit AS (
    SELECT scope, b AS ordinal, column_b AS feature, correlation, coalesce(round(correlation, 9), -1) AS strength
    FROM pairs
    WHERE a = 2
), meetings AS (
    SELECT pairs.scope, a, b, row_number() OVER (ORDER BY a, b) AS step,
        CASE WHEN column_a = 'loan_rate' THEN b WHEN column_b = 'loan_rate' OR x.strength < y.strength THEN a ELSE b END
            AS loser
    FROM pairs JOIN fit x ON x.ordinal = a JOIN fit y ON y.ordinal = b
    WHERE pairs.correlation > 0.95
)
SELECT fit.feature, fit.correlation, rival.feature IS NULL AS selected, rival.feature AS dropped_by
FROM fit
LEFT JOIN ({{_pruning}}) USING (scope)
LEFT JOIN fit rival ON rival.ordinal = winners[list_position(losers, fit.ordinal)]
