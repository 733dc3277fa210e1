WITH r AS (
    SELECT dataset, unit_id, cycle,
           list_transform([*COLUMNS('^se')], lambda x: nullif(x, 'NaN') + 0) AS content,
           cycle < max(cycle) OVER (PARTITION BY dataset, unit_id ORDER BY row_id) AS is_late
    FROM train_readings WHERE unit_id IS NOT NULL AND cycle IS NOT NULL
), cycles AS (
    SELECT dataset, unit_id, cycle, count(*) AS n, count(DISTINCT content) AS n_versions,
           count(*) FILTER (is_late) AS late,
           coalesce(cycle - lag(cycle) OVER (PARTITION BY dataset, unit_id ORDER BY cycle) - 1, 0)
               AS gap
    FROM r GROUP BY dataset, unit_id, cycle
)
SELECT dataset, unit_id, CAST(sum(n) AS BIGINT) AS n_rows, min(cycle) AS first_cycle,
       max(cycle) AS last_cycle, CAST(sum(gap) AS BIGINT) AS n_missing, max(gap) AS longest_gap,
       count(*) FILTER (n > 1) AS n_repeated, count(*) FILTER (n_versions > 1) AS n_conflicting,
       CAST(sum(late) AS BIGINT) AS n_late
FROM cycles
GROUP BY ALL
