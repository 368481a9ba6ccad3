WITH scored AS (
    SELECT series_id, balance AS y,
        if(credit_limit IS NULL, NULL, greatest(trunc(credit_limit), 1)) AS cap,
        cap * tanh((planned_in - planned_out) / cap) - 0.05::DOUBLE * is_payroll_day AS prediction
    FROM ({{_ledger}})
), tallies AS (
    SELECT series_id, count(prediction) AS n_scored, count(*) - count(prediction) AS n_refused,
        avg(prediction) AS mean_prediction, count(y - prediction) AS n_rows
    FROM scored
    GROUP BY series_id
), accuracy AS (
    SELECT series_id, {{_errors}}, {{_r2}}
    FROM (SELECT *, y - prediction AS e FROM scored)
    WHERE e IS NOT NULL
    GROUP BY series_id
)
SELECT * FROM tallies LEFT JOIN accuracy USING (series_id)
