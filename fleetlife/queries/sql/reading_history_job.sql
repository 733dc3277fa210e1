WITH keyed AS (
    SELECT *, (coalesce(sent_at, '-infinity'), message_id) AS newness FROM {messages}
    WHERE unit_id IS NOT NULL AND cycle IS NOT NULL
), holding AS (
    SELECT dataset, unit_id, cycle, row_id, COLUMNS('^(setting|sensor)_') FROM {readings}
    WHERE rul IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dataset, unit_id, cycle)
    UNION ALL BY NAME
    SELECT * FROM keyed
    QUALIFY newness = max(newness) OVER (PARTITION BY dataset, unit_id, cycle ORDER BY received_at)
)
SELECT dataset, unit_id, cycle, CAST(row_number() OVER in_time AS INTEGER) AS version, row_id,
       message_id, received_at AS valid_from, lead(received_at) OVER in_time AS valid_to,
       COLUMNS('^(setting|sensor)_')
FROM holding
WINDOW in_time AS (PARTITION BY dataset, unit_id, cycle ORDER BY received_at NULLS FIRST)
