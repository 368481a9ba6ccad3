SELECT * EXCLUDE (balance, balance_lag3, income_lag3, outcome_lag3) FROM ({{_day_features}})
