SELECT dataset, unit_id, feature, count(x) AS n, favg(x) AS mean, stddev_samp(x) AS std
FROM {sensor_values} WHERE unit_id IS NOT NULL
GROUP BY ALL
