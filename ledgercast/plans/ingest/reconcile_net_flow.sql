SELECT series_id, value_date, income - outcome AS net_flow, balance, abs(income - outcome - balance) > 1e-6 AS mismatch
FROM ({{_ledger}})
