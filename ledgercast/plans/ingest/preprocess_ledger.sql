SELECT * FROM ({{_parsed_feed}})
WHERE value_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, value_date ORDER BY feed_seq DESC) = 1
