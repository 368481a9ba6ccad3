WITH candidates AS (
    SELECT *, string_split(file_path, '/')[-1] = 'ledger.csv' AS standard
    FROM landed_files
    WHERE ends_with(file_path, '.csv') OR ends_with(file_path, '.json')
    QUALIFY standard = bool_or(standard) OVER (PARTITION BY series_id)
), chosen AS (
    SELECT series_id, file_path, modified_at AT TIME ZONE 'UTC' AS modified_at, strlen(file_text) AS size_bytes
    FROM candidates
    WHERE file_text <> ''
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY modified_at DESC, file_path) = 1
)
SELECT * FROM (SELECT DISTINCT series_id FROM landed_files) LEFT JOIN chosen USING (series_id)
