SELECT series_id, count(prediction) AS n_predictions, avg(prediction) AS mean_prediction,
    median(prediction) AS median_prediction, if(n_predictions = 1, 0, stddev_samp(prediction)) AS std_prediction,
    count(*) FILTER (is_outlier) / nullif(n_predictions, 0) AS outlier_share
FROM ({{_outliers}})
GROUP BY series_id
