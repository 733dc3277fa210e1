-- One row per split, reading and field, with the value as x; NaN is null.
SELECT split, row_id, dataset, feature, position, CASE WHEN NOT isnan(x) THEN x END AS x
FROM (
    SELECT * REPLACE (CAST(unit_id AS DOUBLE) AS unit_id, CAST(cycle AS DOUBLE) AS cycle)
    FROM (SELECT 'train' AS split, * FROM train_readings
          UNION ALL SELECT 'test', * FROM test_readings)
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (split, row_id, dataset))))
JOIN {fields} USING (feature)
