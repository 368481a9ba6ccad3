-- Each series' champion, or else its highest version.
SELECT * FROM ({{_versions}})
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY is_champion DESC, model_version DESC) = 1
