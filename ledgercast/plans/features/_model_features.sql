-- The twenty model features of a table named history.
SELECT h.* EXCLUDE (balance),
    (EXISTS (SELECT 1 FROM tax_calendar WHERE due_date = value_date))::INT AS is_tax_day,
    r.* EXCLUDE (rate_date),
    balance
FROM ({{_history_features}}) h
ASOF LEFT JOIN ({{_scaled_rates}}) r ON value_date >= rate_date
