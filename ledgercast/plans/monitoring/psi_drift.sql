WITH sides AS (SELECT {'series_id': series_id, 'column_name': column_name} AS scope, * FROM ({{_measures}}))
SELECT scope.*, n_baseline, n_current, psi, out_of_range_share, status FROM ({{_stability_index}})
