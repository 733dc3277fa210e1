-- sensor_15 in history order, with its difference and its centred ten-row mean.
SELECT row_id, dataset, unit_id, cycle, sensor_15 AS value,
       sensor_15 - lag(sensor_15) OVER history AS diff,
       CASE WHEN count(sensor_15) OVER frame = 10 THEN avg(sensor_15) OVER frame END AS rolling_mean
FROM {readings}
WHERE rul IS NOT NULL
WINDOW history AS (PARTITION BY dataset, unit_id ORDER BY cycle, row_id),
       frame AS (PARTITION BY dataset, unit_id ORDER BY cycle, row_id
                 ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING)
