-- One row per ledger row and numeric column; the predictors have the ordinals 3 to 10.
SELECT series_id, value_date, balance, value_date >= '2021-07-01' AS is_current,
    unnest(range(11)) AS ordinal,
    unnest(['income', 'outcome', 'balance', 'planned_in', 'planned_out', 'payment_count', 'fx_turnover',
        'credit_limit', 'deposit_rate', 'loan_rate', 'is_payroll_day']) AS column_name,
    unnest([income, outcome, balance, planned_in, planned_out, payment_count, fx_turnover,
        credit_limit, deposit_rate, loan_rate, is_payroll_day]) AS amount
FROM ({{_ledger}})
