SELECT row_id, dataset, unit_id, cycle,
       rul + max(cycle) OVER (PARTITION BY dataset, unit_id) - cycle AS rul
FROM test_readings LEFT JOIN rul_labels USING (dataset, unit_id)
