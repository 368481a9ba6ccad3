-- Day lags and moving averages of the three flows.
SELECT series_id, value_date, balance,
    lag(COLUMNS('^(balance|income|outcome)$'), 1) OVER w AS "\1_lag1",
    lag(COLUMNS('^(balance|income|outcome)$'), 2) OVER w AS "\1_lag2",
    lag(COLUMNS('^(balance|income|outcome)$'), 3) OVER w AS "\1_lag3",
    lag(COLUMNS('^(balance|income|outcome)$'), 7) OVER w AS "\1_lag7",
    avg(COLUMNS('^(balance|income|outcome)$')) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS "\1_ma3",
    avg(COLUMNS('^(balance|income|outcome)$')) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS "\1_ma7",
    avg(COLUMNS('^(balance|income|outcome)$')) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS "\1_ma30"
FROM (SELECT series_id, value_date, balance, income, outcome FROM ({{_dense_ledger}}))
WINDOW w AS (PARTITION BY series_id ORDER BY value_date)
