SELECT series_id, value_date, greatest(prediction, 0) AS placed, e AS residual, {{_profit}} AS profit
FROM ({{_held_out}})
