WITH history AS ({{_ledger}}), fitting_rates AS ({{_rates}})
SELECT * FROM ({{_model_features}}) WHERE COLUMNS(* EXCLUDE balance) IS NOT NULL
