SELECT row_id, dataset, unit_id, cycle, life_progress, life_stage, stage_order FROM {readings}
