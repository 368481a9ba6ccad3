WITH RECURSIVE versions AS ({{_versions}}), moments AS (
    SELECT series_id, model_version, mae, epoch_ms(start_time) AS changed_at, 'automatic' AS change_kind FROM versions
    UNION ALL
    SELECT series_id, model_version, mae, promote_at AT TIME ZONE 'UTC', 'manual'
    FROM versions
    WHERE promote_at IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY changed_at, change_kind, model_version) AS step
    FROM moments
), replay AS (
    SELECT DISTINCT series_id, 0::BIGINT AS step, NULL::BIGINT AS champion, NULL::DOUBLE AS champion_mae,
        NULL::BIGINT AS previous_version
    FROM numbered
    UNION ALL
    SELECT series_id, step, if(wins, model_version, champion), if(wins, mae, champion_mae), champion
    FROM (
        SELECT n.*, champion, champion_mae, change_kind = 'manual' OR mae <= coalesce(champion_mae, mae) AS wins
        FROM replay r JOIN numbered n ON n.series_id = r.series_id AND n.step = r.step + 1
    )
)
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY step))::INT AS change_no, changed_at, change_kind,
    model_version, previous_version, step = max(step) OVER (PARTITION BY series_id) AS is_current
FROM replay JOIN numbered USING (series_id, step)
WHERE champion IS DISTINCT FROM previous_version
