CASE WHEN count(*) = 1 THEN NULL
    WHEN count(DISTINCT y) = 1 THEN bool_and(e = 0)::DOUBLE
    ELSE 1 - avg(e * e) / var_pop(y)
END AS r2
