-- The stored ledger, with NaN and infinities as null.
SELECT series_id, value_date,
    if(isfinite(income), income, NULL) AS income,
    if(isfinite(outcome), outcome, NULL) AS outcome,
    if(isfinite(balance), balance, NULL) AS balance,
    if(isfinite(planned_in), planned_in, NULL) AS planned_in,
    if(isfinite(planned_out), planned_out, NULL) AS planned_out,
    payment_count,
    if(isfinite(fx_turnover), fx_turnover, NULL) AS fx_turnover,
    if(isfinite(credit_limit), credit_limit, NULL) AS credit_limit,
    if(isfinite(deposit_rate), deposit_rate, NULL) AS deposit_rate,
    if(isfinite(loan_rate), loan_rate, NULL) AS loan_rate,
    is_payroll_day, channel, desk
FROM ledger_days
