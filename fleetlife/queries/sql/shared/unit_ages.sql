-- The largest cycle of each failed (train) and running (test) unit.
SELECT has_failed, dataset, unit_id, max(cycle) AS age
FROM (SELECT true AS has_failed, * FROM train_readings UNION ALL SELECT false, * FROM test_readings)
WHERE unit_id IS NOT NULL AND cycle IS NOT NULL
GROUP BY ALL
