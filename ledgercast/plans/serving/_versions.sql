-- The registry, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(mae), mae, NULL) AS mae, if(isfinite(rmse), rmse, NULL) AS rmse, if(isfinite(mape), mape, NULL) AS mape
), list_contains(aliases, 'champion') AS is_champion
FROM model_versions
