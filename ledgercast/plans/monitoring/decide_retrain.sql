WITH latest AS ({{_latest_reports}}), tested AS (
    SELECT series_id, report_date, d.reasons AS of_data, p.reasons AS of_predictions,
        d.report_status = 'critical' AND regexp_matches(d.said, 'data_quality:|alert:data_quality_critical') AS blocked,
        least(d.metrics.row_count, p.metrics.row_count) < 30
            OR contains(concat(d.said, '|', p.said), 'row_count<min_rows') AS too_small,
        [code FOR code IN [
            if(if(isfinite(p.metrics.mae_ratio), p.metrics.mae_ratio >= 1.2,
                contains(p.said, 'quality:mae_degradation')), 'quality:mae_degradation', NULL),
            if(d.need_retrain OR d.report_status = 'critical' AND regexp_matches(d.said, 'data_drift:|psi>critical'),
                'data_drift:critical', NULL),
            if(contains(p.said, 'prediction_drift:psi>critical')
                OR p.need_retrain AND regexp_matches(p.said, 'prediction_drift:|psi>critical'),
                'prediction_drift:critical', NULL),
            if(contains(p.said, 'anomaly:consecutive_days>=threshold') OR p.metrics.streak_days >= 2,
                'anomaly:consecutive_days>=threshold', NULL)
        ] IF code IS NOT NULL] AS causes,
        regexp_matches(p.said, 'anomaly:(outlier|change_point)_detected') AS isolated
    FROM (SELECT * FROM latest WHERE report_kind = 'data_report') d
    FULL JOIN (SELECT * FROM latest WHERE report_kind = 'prediction_report') p USING (series_id, report_date)
), decided AS (
    SELECT series_id, report_date,
        CASE WHEN blocked THEN 'blocked' WHEN too_small OR len(causes) = 0 THEN 'skip' ELSE 'retrain' END AS decision,
        list_concat(of_data, if(blocked, [], of_predictions),
            CASE WHEN blocked THEN ['blocked:data_quality_critical', 'blocked:retrain_on_bad_data_forbidden']
                WHEN too_small THEN ['skip:not_enough_rows']
                WHEN len(causes) = 0 AND isolated THEN ['skip:single_anomaly_or_change_point']
                ELSE causes END) AS codes
    FROM tested
)
SELECT series_id, report_date, decision, decision = 'retrain' AS need_retrain,
    coalesce(array_to_string([code FOR code IN list_sort(list_distinct(codes)) IF code <> ''], ','), '') AS reasons
FROM decided
