WITH points AS (SELECT dataset, life_stage AS name, 30 AS bins, sensor_11 AS x FROM {readings})
SELECT * RENAME (name AS life_stage) FROM {histogram}
