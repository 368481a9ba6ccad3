WITH both_sides AS (SELECT series_id, channel, desk, value_date >= '2021-07-01' AS is_current FROM ledger_days)
SELECT * FROM ({{_category_shares}})
