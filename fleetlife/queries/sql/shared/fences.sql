-- Quartiles and outlier fences per dataset and sensor.
SELECT dataset, feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
       q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
FROM {sensor_values}
GROUP BY dataset, feature
