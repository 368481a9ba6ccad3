-- Lag, rolling and calendar features of a table named history.
SELECT series_id, value_date,
    lag(balance, 1) OVER w AS target_lag_1,
    lag(balance, 2) OVER w AS target_lag_2,
    lag(balance, 7) OVER w AS target_lag_7,
    if(count(balance) OVER w3 = 3, avg(balance) OVER w3, NULL) AS target_rolling_mean_3,
    if(count(balance) OVER w3 = 3, stddev_samp(balance) OVER w3, NULL) AS target_rolling_std_3,
    if(count(balance) OVER w7 = 7, avg(balance) OVER w7, NULL) AS target_rolling_mean_7,
    if(count(balance) OVER w7 = 7, stddev_samp(balance) OVER w7, NULL) AS target_rolling_std_7,
    if(count(balance) OVER w30 = 30, avg(balance) OVER w30, NULL) AS target_rolling_mean_30,
    if(count(balance) OVER w30 = 30, stddev_samp(balance) OVER w30, NULL) AS target_rolling_std_30,
    (isodow(value_date) - 1)::INT AS day_of_week,
    day(value_date)::INT AS day_of_month,
    month(value_date)::INT AS "month",
    quarter(value_date)::INT AS "quarter",
    (day(value_date) = 1)::INT AS is_month_start,
    (day(value_date + 1) = 1)::INT AS is_month_end,
    balance
FROM history
WINDOW w AS (PARTITION BY series_id ORDER BY value_date),
    w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w30 AS (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
