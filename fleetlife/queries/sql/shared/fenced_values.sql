-- Sensor values beside their fences.
SELECT *, coalesce(x < lower_bound - 1e-9, false) AS is_low,
       coalesce(x > upper_bound + 1e-9, false) AS is_high
FROM {sensor_values} JOIN {fences} USING (dataset, feature)
