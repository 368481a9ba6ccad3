WITH fitting_rates AS ({{_rates}}), joined AS (
    SELECT * EXCLUDE (rate_date) FROM ({{_day_features}}) LEFT JOIN ({{_scaled_rates}}) ON rate_date = value_date
), filled AS (
    SELECT series_id, value_date, balance,
        last_value(COLUMNS(* EXCLUDE (series_id, value_date, balance)) IGNORE NULLS)
            OVER (PARTITION BY series_id ORDER BY value_date)
    FROM joined
)
SELECT series_id, value_date, COLUMNS('_(lag|ma)[0-9]+$'), month(value_date)::INT AS "month",
    {{_seasonality}},
    {{_weekday_flags}},
    usd_rate, overnight_rate, inflation_nowcast, is_auction_day,
    (EXISTS (SELECT 1 FROM tax_calendar WHERE due_date = value_date))::INT AS tax_day,
    balance
FROM filled
WHERE COLUMNS(*) IS NOT NULL
