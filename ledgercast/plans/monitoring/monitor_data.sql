WITH quality AS ({{data_quality}}), sides AS (
    SELECT {'series_id': series_id, 'column_name': column_name} AS scope, * FROM ({{_feed_against_history}})
), both_sides AS (
    SELECT series_id, channel, desk, false AS is_current FROM ledger_days
    UNION ALL
    SELECT series_id, channel, desk, true FROM ledger_feed
), findings AS (
    SELECT series_id, unnest(string_split(reasons, ',')) AS reason FROM quality
    UNION ALL
    SELECT series_id, 'alert:data_quality_critical' FROM quality WHERE status = 'critical'
    UNION ALL
    SELECT series_id, unnest(['alert:data_quality_critical', 'data_quality:missing_current_data'])
    FROM (SELECT series_id FROM ledger_days EXCEPT SELECT series_id FROM ledger_feed)
    UNION ALL
    SELECT series_id, 'data_drift:missing_reference_data'
    FROM (SELECT series_id FROM ledger_feed EXCEPT SELECT series_id FROM ledger_days)
    UNION ALL
    SELECT series_id, 'data_drift:' || column_name || if(status = 'critical', ':psi>critical', ':psi>threshold')
    FROM (SELECT scope.*, status FROM ({{_stability_index}}))
    QUALIFY status = 'critical'
        OR status = 'warning' AND NOT bool_or(status = 'critical') OVER (PARTITION BY series_id ORDER BY column_name)
    UNION ALL
    SELECT DISTINCT series_id, 'data_drift:' || column_name || ':category_share_delta'
    FROM ({{_category_shares}})
    WHERE status = 'warning'
), assessed AS (
    SELECT series_id, bool_or(reason LIKE 'alert:%') AS poor, bool_or(reason LIKE '%psi>critical') AS drifting,
        coalesce(string_agg(nullif(reason, ''), ',' ORDER BY reason), '') AS reasons
    FROM findings
    GROUP BY series_id
)
SELECT series_id, CASE WHEN poor OR drifting THEN 'critical' WHEN reasons <> '' THEN 'warning' ELSE 'ok' END AS status,
    drifting AND NOT poor AS need_retrain, reasons
FROM assessed
