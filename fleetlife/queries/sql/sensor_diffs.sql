SELECT row_id, dataset, unit_id, cycle,
       COLUMNS('^sensor_.*') - lag(COLUMNS('^sensor_.*')) OVER (
           PARTITION BY dataset, unit_id ORDER BY cycle, row_id
       ) AS "\0_diff"
FROM {readings}
WHERE rul IS NOT NULL
