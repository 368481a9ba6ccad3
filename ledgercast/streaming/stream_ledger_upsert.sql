SELECT *, count(*) OVER w AS deliveries
FROM ({{_parsed_feed}})
WHERE value_date IS NOT NULL
WINDOW w AS (PARTITION BY series_id, value_date)
QUALIFY feed_seq = max(feed_seq) OVER w
