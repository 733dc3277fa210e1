SELECT * EXCLUDE (lifetime, life_progress, stage_order, life_stage) FROM {readings}
