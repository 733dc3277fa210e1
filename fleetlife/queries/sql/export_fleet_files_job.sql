WITH lines AS (
    SELECT split || '_' || dataset || '.txt' AS file_name,
           row_number() OVER (file ORDER BY r.unit_id, cycle, row_id) AS line_no,
           r.unit_id AS source_unit_id, dense_rank() OVER (file ORDER BY r.unit_id) AS unit_id,
           cycle, CASE WHEN isfinite(COLUMNS('^se.*')) THEN COLUMNS('^se.*') END AS "\0",
           split, dataset
    FROM (SELECT 'train' AS split, * FROM train_readings
          UNION ALL SELECT 'test', * FROM test_readings) AS r
    WHERE r.unit_id IS NOT NULL AND cycle IS NOT NULL
    WINDOW file AS (PARTITION BY split, dataset)
)
SELECT * EXCLUDE (split, dataset) FROM lines
UNION ALL BY NAME
SELECT DISTINCT 'RUL_' || t.dataset || '.txt' AS file_name, t.unit_id AS line_no,
       source_unit_id, t.unit_id, rul
FROM lines AS t
LEFT JOIN rul_labels AS l ON l.dataset = t.dataset AND l.unit_id = source_unit_id
WHERE split = 'test'
