WITH recorded AS (
    SELECT file_name[6:-5] AS dataset, unit_id, count(*) AS n, max(cycle) AS last_cycle
    FROM {line_values}
    WHERE regexp_full_match(file_name, 'test_.+\.txt') AND position = 0
      AND unit_id IS NOT NULL AND cycle IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, unit_id, coalesce(n, 0) AS n_rows, last_cycle, rul AS label,
       last_cycle + rul AS failure_cycle,
       CASE WHEN n IS NULL THEN 'no_readings' WHEN rul IS NULL THEN 'no_label' ELSE 'labelled' END
           AS status
FROM recorded FULL JOIN {file_labels} USING (dataset, unit_id)
