WITH counts AS (
    SELECT series_id, count(*) AS row_count, count(*) - count(value_date) AS invalid_dates,
        count(*) FILTER (sharing > 1) AS duplicate_dates,
        5 * count(*) - count(balance) - count(income) - count(outcome) - count(channel) - count(desk) AS missing_values
    FROM (SELECT *, count(*) OVER (PARTITION BY series_id, value_date) AS sharing FROM ({{_parsed_feed}}))
    GROUP BY series_id
), shifted AS (
    SELECT series_id, column_name
    FROM ({{_feed_against_history}})
    GROUP BY series_id, column_name
    HAVING count(amount) FILTER (NOT is_current) >= 2
        AND abs(avg(amount) FILTER (is_current) - avg(amount) FILTER (NOT is_current))
            >= 3 * greatest(stddev_samp(amount) FILTER (NOT is_current), 1e-6)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY column_name) = 1
), findings AS (
    SELECT counts.*,
        nullif(concat_ws(',',
            if(duplicate_dates > 0, 'data_quality:duplicate_dates', NULL),
            if(invalid_dates > 0, 'data_quality:invalid_dates', NULL),
            if(row_count < 30, 'data_quality:row_count<min_rows', NULL)), '') AS faults,
        if(missing_values > 0, 'data_quality:missing_values', 'data_quality:' || column_name || ':mean_shift')
            AS caution
    FROM counts LEFT JOIN shifted USING (series_id)
)
SELECT * EXCLUDE (faults, caution),
    CASE WHEN faults IS NOT NULL THEN 'critical' WHEN caution IS NOT NULL THEN 'warning' ELSE 'ok' END AS status,
    coalesce(faults, caution, '') AS reasons
FROM findings
