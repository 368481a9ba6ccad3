WITH winners AS (
    SELECT series_id, model_version AS winner
    FROM model_versions
    WHERE promote_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY promote_at DESC, model_version DESC) = 1
), moved AS (
    SELECT series_id, model_version, promote_at,
        CASE WHEN winner IS NULL THEN aliases WHEN winner = model_version THEN aliases || ['champion']
            ELSE [name FOR name IN aliases IF name <> 'champion'] END AS held
    FROM model_versions LEFT JOIN winners USING (series_id)
)
SELECT series_id, model_version, coalesce(array_to_string(list_sort(list_distinct(held)), ','), '') AS aliases,
    if(promote_at IS NULL, NULL, 'production') AS env, if(promote_at IS NULL, NULL, 'manual_cli') AS promoted_by,
    promote_at AT TIME ZONE 'UTC' AS promoted_at
FROM moved
