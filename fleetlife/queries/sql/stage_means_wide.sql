SELECT dataset, feature, favg(x) FILTER (stage_order = 0) AS early_life,
       favg(x) FILTER (stage_order = 1) AS mid_life, favg(x) FILTER (stage_order = 2) AS late_life
FROM {sensor_values}
GROUP BY ALL
