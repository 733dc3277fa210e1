WITH stored AS (
    SELECT dataset, unit_id, cycle, COLUMNS('^(setting|sensor)_') FROM {readings}
    WHERE rul IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dataset, unit_id, cycle)
), incoming AS (
    SELECT dataset, unit_id, cycle, COLUMNS('^(setting|sensor)_'), message_id
    FROM {current_messages}
)
SELECT *, 'updated' AS outcome FROM incoming SEMI JOIN stored USING (dataset, unit_id, cycle)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (dataset, unit_id, cycle)
UNION ALL SELECT *, NULL, 'kept' FROM stored ANTI JOIN incoming USING (dataset, unit_id, cycle)
