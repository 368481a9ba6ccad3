WITH history AS ({{preprocess_ledger}}), fitting_rates AS (SELECT * FROM ({{_rates}}) WHERE rate_date < '2021-10-01')
SELECT * EXCLUDE (balance) FROM ({{_model_features}})
