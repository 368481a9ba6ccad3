SELECT series_id, count(*) AS n_rows, {{_errors}}, {{_r2}}, sum({{_profit}}) AS profit, 0.21::DOUBLE AS key_rate
FROM ({{_held_out}})
GROUP BY series_id
