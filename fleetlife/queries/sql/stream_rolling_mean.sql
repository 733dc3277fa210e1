SELECT dataset, unit_id, cycle, sensor_15 AS value, sensor_15 - lag(sensor_15) OVER history AS diff,
       CASE WHEN count(sensor_15) OVER frame = 10 THEN avg(sensor_15) OVER frame END AS rolling_mean
FROM {current_messages}
WINDOW history AS (PARTITION BY dataset, unit_id ORDER BY cycle),
       frame AS (PARTITION BY dataset, unit_id ORDER BY cycle
                 ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING)
