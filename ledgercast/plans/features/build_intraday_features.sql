WITH kept AS (
    SELECT ts, event_id, amount AS "value", count(*) OVER (PARTITION BY ts) AS deliveries
    FROM (SELECT ts, event_id, if(isfinite("value"), "value", NULL) AS amount FROM events WHERE ts IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY event_id DESC, amount DESC NULLS LAST) = 1
)
SELECT *,
    lag("value", 1) OVER w AS target_lag_1,
    lag("value", 2) OVER w AS target_lag_2,
    lag("value", 7) OVER w AS target_lag_7,
    if(count("value") OVER w3 = 3, avg("value") OVER w3, NULL) AS target_rolling_mean_3,
    if(count("value") OVER w3 = 3, stddev_samp("value") OVER w3, NULL) AS target_rolling_std_3,
    if(count("value") OVER w7 = 7, avg("value") OVER w7, NULL) AS target_rolling_mean_7,
    if(count("value") OVER w7 = 7, stddev_samp("value") OVER w7, NULL) AS target_rolling_std_7,
    if(count("value") OVER w30 = 30, avg("value") OVER w30, NULL) AS target_rolling_mean_30,
    if(count("value") OVER w30 = 30, stddev_samp("value") OVER w30, NULL) AS target_rolling_std_30,
    (isodow(ts) - 1)::INT AS day_of_week,
    day(ts)::INT AS day_of_month,
    month(ts)::INT AS "month",
    quarter(ts)::INT AS "quarter",
    (day(ts) = 1)::INT AS is_month_start,
    (day(ts::DATE + 1) = 1)::INT AS is_month_end
FROM kept
WINDOW w AS (ORDER BY ts),
    w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w30 AS (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
