SELECT file_name, line_no, line, CAST(len(tokens) AS INTEGER) AS n_fields, outcome AS reason,
       feature, tokens[position + 1] AS token
FROM {checked_lines}
LEFT JOIN {fields} ON position = culprit - 1 AND outcome <> 'too_many_fields'
WHERE outcome NOT IN ('accepted', 'blank')
