SELECT row_id, dataset, unit_id, cycle, rul, feature, x AS value
FROM {sensor_values} WHERE rul IS NOT NULL AND number IN (9, 21)
