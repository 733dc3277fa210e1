SELECT row_id, dataset, unit_id, cycle, feature, x AS value
FROM {sensor_values}
WHERE cycle IS NOT NULL
  AND (unit_id IN (15, 25, 55, 75, 90) OR unit_id = 1 AND number IN (1, 4, 5, 8, 9, 15))
