WITH cells AS (SELECT *, series_id AS scope FROM ({{_measures}}))
SELECT scope AS series_id, column_a, column_b, n_pairs, correlation FROM ({{_correlations}})
