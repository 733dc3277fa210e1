-- Train readings with non-finite values as null, and every label that follows from the lifetime.
SELECT *, ['Early-life', 'Mid-life', 'Late-life'][stage_order + 1] AS life_stage
FROM (
    SELECT row_id, dataset, unit_id, cycle,
           CASE WHEN isfinite(COLUMNS('^se.*')) THEN COLUMNS('^se.*') END AS "\0",
           CASE WHEN unit_id IS NOT NULL THEN max(cycle) OVER (PARTITION BY dataset, unit_id) END
               AS lifetime,
           lifetime - cycle AS rul,
           cycle / nullif(lifetime, 0) AS life_progress,
           CASE WHEN life_progress < 0 THEN NULL
                WHEN life_progress <= 0.2e0 THEN 0
                WHEN life_progress <= 0.8e0 THEN 1
                WHEN life_progress <= 1 THEN 2 END AS stage_order
    FROM train_readings
)
