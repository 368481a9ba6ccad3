WITH sides AS (
    SELECT {'series_id': series_id, 'column_name': column_name} AS scope, * FROM ({{_measures}})
), both_sides AS (
    SELECT series_id, channel, desk, value_date >= '2021-07-01' AS is_current FROM ledger_days
), findings AS (
    SELECT series_id, column_name, psi, ks_statistic,
        CASE WHEN status = 'critical' THEN 'psi>critical'
            WHEN status = 'warning' AND NOT bool_or(status = 'critical') OVER so_far THEN 'psi>threshold'
        END AS finding
    FROM (SELECT scope.*, psi, status FROM ({{_stability_index}}))
    JOIN (SELECT scope.*, ks_statistic FROM ({{_ks_statistic}})) USING (series_id, column_name)
    WINDOW so_far AS (PARTITION BY series_id ORDER BY column_name)
    UNION ALL BY NAME
    SELECT DISTINCT series_id, column_name, max_share_delta,
        if(status = 'warning', 'category_share_delta', NULL) AS finding
    FROM ({{_category_shares}})
)
SELECT series_id,
    CASE WHEN max(psi) >= 0.25 THEN 'critical' WHEN count(finding) > 0 THEN 'warning' ELSE 'ok' END AS status,
    last(column_name ORDER BY round(psi, 9), column_name) FILTER (psi IS NOT NULL) AS most_drifted_column,
    round(max(psi), 9) AS max_psi, max(ks_statistic) AS max_ks_statistic, max(max_share_delta) AS max_share_delta,
    coalesce(string_agg('data_drift:' || column_name || ':' || finding, ',' ORDER BY column_name), '') AS reasons
FROM findings
GROUP BY series_id
