(isodow(value_date) = 1)::INT AS dow_0, (isodow(value_date) = 2)::INT AS dow_1, (isodow(value_date) = 3)::INT AS dow_2,
(isodow(value_date) = 4)::INT AS dow_3, (isodow(value_date) = 5)::INT AS dow_4, (isodow(value_date) = 6)::INT AS dow_5,
(isodow(value_date) = 7)::INT AS dow_6
