SELECT dataset, feature, count(level) AS n_units,
       CASE WHEN max(level) - min(level) > 1e-9
             AND count(DISTINCT lifetime) FILTER (level IS NOT NULL) > 1
            THEN corr(level, lifetime) END AS r
FROM (SELECT dataset, unit_id, feature, lifetime,
             favg(x) FILTER (cycle <= 10 AND unit_id IS NOT NULL) AS level
      FROM {sensor_values} GROUP BY ALL)
GROUP BY ALL
