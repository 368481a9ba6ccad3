WITH history AS ({{_ledger}})
SELECT series_id, value_date, day_of_week, day_of_month, "month", "quarter", is_month_start, is_month_end,
    {{_weekday_flags}},
    (day_of_week < 5)::INT AS is_business_day,
    (day_of_month IN (15, 28))::INT AS is_fixed_due_day,
    (EXISTS (SELECT 1 FROM tax_calendar WHERE due_date = value_date))::INT AS is_tax_day,
    {{_seasonality}}
FROM ({{_history_features}})
