-- One row per train reading and sensor, with the value as x.
SELECT *, CAST(feature[8:] AS INTEGER) AS number
FROM {readings} UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^sensor_')))
