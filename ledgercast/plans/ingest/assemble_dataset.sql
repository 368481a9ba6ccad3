SELECT series_id, value_date, income, outcome, balance, c.* EXCLUDE (value_date),
    i.* EXCLUDE (value_date, migration_balance), q."close", r.usd_rate
FROM ({{_ledger}})
JOIN ({{workday_tax_calendar}}) c USING (value_date)
JOIN ({{indicators_daily}}) i USING (value_date)
JOIN ({{quotes_daily}}) q USING (value_date)
JOIN ({{_rates}}) r ON rate_date = value_date
WHERE digitalization_level + population_density + gdp_per_capita + unemployment_rate + trade_balance + inflation_rate
    IS NOT NULL
