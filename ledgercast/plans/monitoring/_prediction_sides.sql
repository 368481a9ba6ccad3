-- Training-time and served predictions as sides.
SELECT series_id, false AS is_current, prediction AS amount FROM baseline_predictions WHERE isfinite(prediction)
UNION ALL
SELECT series_id, true, prediction FROM ({{_served}})
