SELECT series_id, value_date, r.* FROM ledger_days ASOF LEFT JOIN ({{_rates}}) r ON value_date >= rate_date
