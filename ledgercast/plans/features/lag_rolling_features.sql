WITH history AS ({{_ledger}})
SELECT series_id, value_date, COLUMNS('^target_') FROM ({{_history_features}})
