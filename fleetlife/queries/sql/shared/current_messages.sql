-- The newest message of each unit and cycle.
SELECT * FROM {messages}
WHERE unit_id IS NOT NULL AND cycle IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset, unit_id, cycle ORDER BY sent_at DESC NULLS LAST, message_id DESC
) = 1
