WITH history AS ({{_ledger}}), models AS ({{_serving}})
SELECT * FROM ({{_predicted_history}}) WHERE prediction IS NOT NULL
