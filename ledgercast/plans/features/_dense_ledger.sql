-- Every series on a gap-free calendar.
SELECT *, l.series_id IS NOT NULL AS observed
FROM (
    SELECT series_id, unnest(generate_series(min(value_date), max(value_date), INTERVAL 1 DAY))::DATE AS value_date
    FROM ledger_days
    GROUP BY series_id
)
LEFT JOIN ({{_ledger}}) l USING (series_id, value_date)
