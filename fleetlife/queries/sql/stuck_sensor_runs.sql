WITH marked AS (
    SELECT *, coalesce(x <> lag(x) OVER history, true) AS starts_run,
           row_number() OVER history AS place
    FROM {sensor_values} WHERE rul IS NOT NULL
    WINDOW history AS (PARTITION BY dataset, unit_id, feature ORDER BY cycle, row_id)
), runs AS (
    SELECT *, count(*) FILTER (starts_run)
                  OVER (PARTITION BY dataset, unit_id, feature ORDER BY place) AS run
    FROM marked
    SEMI JOIN (SELECT dataset, feature FROM marked GROUP BY ALL HAVING count(DISTINCT x) > 2)
        USING (dataset, feature)
)
SELECT dataset, unit_id, feature, arg_min(row_id, place) AS first_row_id, min(cycle) AS first_cycle,
       max(cycle) AS last_cycle, count(*) AS n_rows, min(x) AS value
FROM runs
GROUP BY dataset, unit_id, feature, run
HAVING n_rows >= 10
