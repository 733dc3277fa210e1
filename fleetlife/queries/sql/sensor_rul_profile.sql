SELECT dataset, feature, rul, count(*) AS n, count(DISTINCT unit_id) AS n_units, favg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min, max(x) AS max
FROM {sensor_values} WHERE rul IS NOT NULL AND x IS NOT NULL AND number IN (9, 21)
GROUP BY ALL
