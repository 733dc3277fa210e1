-- The valid lines of the label files.
SELECT file_name[5:-5] AS dataset, line_no AS unit_id,
       CAST(regexp_extract(line, '[0-9]+') AS BIGINT) AS rul
FROM label_lines
WHERE regexp_full_match(file_name, 'RUL_.+\.txt')
  AND regexp_full_match(line, '[ \t\n\v\f\r]*[0-9]{1,18}[ \t\n\v\f\r]*')
