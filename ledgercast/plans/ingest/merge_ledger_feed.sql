SELECT series_id, value_date,
    if(f.feed_seq IS NULL, s.income, f.income) AS income,
    if(f.feed_seq IS NULL, s.outcome, f.outcome) AS outcome,
    if(f.feed_seq IS NULL, s.balance, f.balance) AS balance,
    planned_in, planned_out, payment_count, fx_turnover, credit_limit, deposit_rate, loan_rate, is_payroll_day,
    if(f.feed_seq IS NULL, s.channel, f.channel) AS channel,
    if(f.feed_seq IS NULL, s.desk, f.desk) AS desk,
    CASE WHEN f.feed_seq IS NULL THEN 'kept' WHEN s.series_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM ({{_ledger}}) s
FULL JOIN ({{preprocess_ledger}}) f USING (series_id, value_date)
