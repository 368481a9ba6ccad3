sin(2 * pi() * (isodow(value_date) - 1) / 7) AS day_of_week_sin,
cos(2 * pi() * (isodow(value_date) - 1) / 7) AS day_of_week_cos,
sin(2 * pi() * month(value_date) / 12) AS month_sin,
cos(2 * pi() * month(value_date) / 12) AS month_cos
