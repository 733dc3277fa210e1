-- One row per accepted line and field, with the value as x.
SELECT file_name, line_no, unit_id, cycle, feature, position,
       nullif(TRY_CAST(tokens[position + 1] AS DOUBLE), 'NaN') + 0 AS x,
       CASE WHEN unit_id IS NOT NULL THEN max(cycle) OVER (PARTITION BY file_name, unit_id) END
           AS lifetime
FROM (
    SELECT *, TRY_CAST(tokens[1] AS BIGINT) AS unit_id, TRY_CAST(tokens[2] AS BIGINT) AS cycle,
           unnest(range(26)) AS position
    FROM {checked_lines} WHERE outcome = 'accepted'
) JOIN {fields} USING (position)
