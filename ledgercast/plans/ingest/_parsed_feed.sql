-- Every feed row with its day and amounts parsed, null where they are junk.
WITH patterns AS (
    SELECT *, trim(date_text, ' ') AS written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number
    FROM ledger_feed
), typed AS (
    SELECT feed_seq, series_id, channel, desk,
        CASE WHEN written LIKE '0000%' THEN NULL
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
            WHEN regexp_full_match(written, '\d{4}/\d\d/\d\d') THEN try_strptime(written, '%Y/%m/%d')
            WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d')
        END::DATE AS value_date,
        if(regexp_full_match(income, number), try_cast(income AS DOUBLE), NULL) AS income,
        if(regexp_full_match(outcome, number), try_cast(outcome AS DOUBLE), NULL) AS outcome,
        if(regexp_full_match(balance, number), try_cast(balance AS DOUBLE), NULL) AS balance
    FROM patterns
)
SELECT series_id, value_date,
    if(isfinite(income), income, NULL) AS income,
    if(isfinite(outcome), outcome, NULL) AS outcome,
    if(isfinite(balance), balance, NULL) AS balance,
    channel, desk, feed_seq
FROM typed
