-- All days' covariates, standardised by the moments of a table named fitting_rates.
WITH moments AS (
    SELECT name,
        if(count(DISTINCT amount) > 2, avg(amount), 0) AS centre,
        if(count(DISTINCT amount) > 2, stddev_pop(amount), 1) AS unit
    FROM (UNPIVOT fitting_rates ON COLUMNS(* EXCLUDE rate_date) INTO NAME name VALUE amount)
    GROUP BY name
), scaled AS (
    SELECT rate_date, name, (amount - coalesce(centre, 0)) / coalesce(unit, 1) AS z
    FROM (SELECT * FROM ({{_rates}}) UNPIVOT INCLUDE NULLS (amount FOR name IN (COLUMNS(* EXCLUDE rate_date))))
    LEFT JOIN moments USING (name)
)
SELECT rate_date,
    max(z) FILTER (name = 'usd_rate') AS usd_rate,
    max(z) FILTER (name = 'overnight_rate') AS overnight_rate,
    max(z) FILTER (name = 'inflation_nowcast') AS inflation_nowcast,
    max(z) FILTER (name = 'is_auction_day') AS is_auction_day
FROM scaled
GROUP BY rate_date
