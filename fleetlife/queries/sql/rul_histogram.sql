WITH points AS (SELECT dataset, 'rul' AS name, 30 AS bins, CAST(rul AS DOUBLE) AS x FROM {readings})
SELECT * EXCLUDE (name) FROM {histogram}
