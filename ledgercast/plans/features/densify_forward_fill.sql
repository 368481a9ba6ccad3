SELECT series_id, value_date, observed, balance,
    last_value(COLUMNS(* EXCLUDE (series_id, value_date, observed, balance)) IGNORE NULLS)
        OVER (PARTITION BY series_id ORDER BY value_date)
FROM (
    SELECT * EXCLUDE (income, outcome, channel, desk, rate_date)
    FROM ({{_dense_ledger}}) LEFT JOIN ({{_rates}}) ON rate_date = value_date
)
