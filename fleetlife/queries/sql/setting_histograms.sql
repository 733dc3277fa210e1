WITH points AS (
    SELECT dataset, name, 30 AS bins, x
    FROM {readings} UNPIVOT (x FOR name IN (COLUMNS('^setting_')))
)
SELECT * RENAME (name AS feature) FROM {histogram}
