SELECT dataset, unit_id, feature, favg(x) AS mean
FROM {sensor_values} WHERE unit_id IS NOT NULL AND cycle <= 10
GROUP BY ALL
