SELECT dataset, life_stage, stage_order, feature, favg(x) AS mean
FROM {sensor_values} WHERE life_stage IS NOT NULL
GROUP BY ALL
