SELECT row_id, dataset, unit_id, cycle, lifetime, rul, life_progress, life_stage, stage_order
FROM {readings}
