-- The latest revision of each day's market covariates.
SELECT rate_date,
    if(isfinite(usd_rate), usd_rate, NULL) AS usd_rate,
    if(isfinite(overnight_rate), overnight_rate, NULL) AS overnight_rate,
    if(isfinite(inflation_nowcast), inflation_nowcast, NULL) AS inflation_nowcast,
    if(isfinite(is_auction_day), is_auction_day, NULL) AS is_auction_day
FROM macro_rates
QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY rate_seq DESC) = 1
