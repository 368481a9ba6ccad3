WITH marked AS (
    SELECT *, value_date IS NOT NULL AND feed_seq = max(feed_seq) OVER (PARTITION BY series_id, value_date) AS kept
    FROM ({{_parsed_feed}})
)
SELECT series_id,
    count(*) AS rows_before,
    count(*) FILTER (value_date IS NULL) AS invalid_dates,
    count(*) FILTER (value_date IS NOT NULL AND NOT kept) AS duplicated_dates,
    count(*) FILTER (kept) AS rows_after,
    count(*) FILTER (kept AND income IS NULL) AS missing_income,
    count(*) FILTER (kept AND outcome IS NULL) AS missing_outcome,
    count(*) FILTER (kept AND balance IS NULL) AS missing_balance,
    count(*) FILTER (kept AND channel IS NULL) AS missing_channel,
    count(*) FILTER (kept AND desk IS NULL) AS missing_desk,
    min(value_date) AS min_date,
    max(value_date) AS max_date
FROM marked
GROUP BY series_id
