WITH r AS (
    SELECT row_id, dataset, unit_id, cycle, nullif(COLUMNS('^se.*'), 'NaN') AS "\0"
    FROM train_readings
), contents AS (
    SELECT *, list_transform([*COLUMNS('^se')], lambda x: x + 0) AS content FROM r
)
SELECT * EXCLUDE (content),
       min(row_id) OVER (PARTITION BY dataset, unit_id, cycle, content) AS first_row_id
FROM contents
QUALIFY row_id > first_row_id
