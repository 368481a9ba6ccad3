avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(abs(e / nullif(y, 0))) AS mape
