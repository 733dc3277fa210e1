SELECT row_id, dataset, unit_id, cycle, life_progress FROM {readings}
