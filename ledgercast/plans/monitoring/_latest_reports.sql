-- The newest report of each series, date and kind.
SELECT *, coalesce(array_to_string(reasons, '|'), '') AS said
FROM monitor_reports
QUALIFY row_number() OVER (PARTITION BY series_id, report_date, report_kind ORDER BY report_id DESC) = 1
