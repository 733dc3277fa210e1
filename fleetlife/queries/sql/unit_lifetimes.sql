SELECT dataset, unit_id, count(cycle) AS n_cycles, max(cycle) AS lifetime
FROM train_readings WHERE unit_id IS NOT NULL
GROUP BY ALL
