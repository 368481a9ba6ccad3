SELECT m.series_id, value_date, feature,
    (row_number() OVER (PARTITION BY m.series_id, value_date ORDER BY ordinal))::INT AS feature_no,
    amount AS feature_value, balance
FROM ({{_measures}}) m
JOIN ({{select_features}}) s ON s.series_id = m.series_id AND feature = column_name AND selected
