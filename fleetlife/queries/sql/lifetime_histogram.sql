WITH points AS (
    SELECT dataset, 'lifetime' AS name, 15 AS bins, CAST(age AS DOUBLE) AS x
    FROM {unit_ages} WHERE has_failed
)
SELECT * EXCLUDE (name) FROM {histogram}
