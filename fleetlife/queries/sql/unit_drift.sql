SELECT dataset, unit_id, feature, favg(x) FILTER (cycle <= 10) AS initial_mean,
       favg(x) FILTER (cycle > lifetime - 10) AS final_mean, final_mean - initial_mean AS drift,
       drift / nullif(abs(initial_mean), 0) AS relative_drift
FROM {sensor_values} WHERE lifetime >= 20
GROUP BY dataset, unit_id, feature
