-- The amounts of the stored ledger and of the whole feed, as sides.
SELECT series_id, is_current, unnest(['balance', 'income', 'outcome']) AS column_name,
    unnest([balance, income, outcome]) AS amount
FROM (
    SELECT *, false AS is_current FROM ({{_ledger}})
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM ({{_parsed_feed}})
)
