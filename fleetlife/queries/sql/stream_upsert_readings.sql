SELECT dataset, unit_id, cycle, message_id, sent_at, COLUMNS('^(setting|sensor)_')
FROM {current_messages}
