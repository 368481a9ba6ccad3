max(amount) FILTER (ordinal = 3) AS planned_in, max(amount) FILTER (ordinal = 4) AS planned_out,
max(amount) FILTER (ordinal = 5) AS payment_count, max(amount) FILTER (ordinal = 6) AS fx_turnover,
max(amount) FILTER (ordinal = 7) AS credit_limit, max(amount) FILTER (ordinal = 8) AS deposit_rate,
max(amount) FILTER (ordinal = 9) AS loan_rate, max(amount) FILTER (ordinal = 10) AS is_payroll_day
