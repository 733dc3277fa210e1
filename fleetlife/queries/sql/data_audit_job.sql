WITH v AS {line_values},
files AS (
    SELECT file_name, count(*) FILTER (outcome = 'accepted') AS n_rows,
           count(*) FILTER (outcome NOT IN ('accepted', 'blank')) AS n_rejected
    FROM {checked_lines} GROUP BY ALL
), contents AS (
    SELECT file_name, count(DISTINCT content) AS n_distinct
    FROM (SELECT file_name, line_no, list(x ORDER BY position) AS content FROM v GROUP BY ALL)
    GROUP BY ALL
), by_field AS (
    SELECT file_name, sum(n_null) AS n_null,
           string_agg(feature, ',' ORDER BY position) FILTER (n_values = 1) AS constants
    FROM (SELECT file_name, feature, position, count(*) - count(x) AS n_null,
                 count(DISTINCT x) AS n_values FROM v GROUP BY ALL)
    GROUP BY ALL
), cycles AS (
    SELECT file_name, count(*) AS n_units, avg(n) AS cycles_mean, stddev_samp(n) AS cycles_std,
           min(n) AS cycles_min, quantile_cont(n, 0.25) AS cycles_p25,
           quantile_cont(n, 0.5) AS cycles_p50, quantile_cont(n, 0.75) AS cycles_p75,
           max(n) AS cycles_max
    FROM (SELECT file_name, unit_id, count(cycle) AS n FROM v
          WHERE position = 0 AND unit_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT file_name, n_rows, n_rejected, CAST(coalesce(n_null, 0) AS BIGINT) AS n_null,
       n_rows - coalesce(n_distinct, 0) AS n_duplicates,
       coalesce(constants, '') AS constant_columns,
       coalesce(n_units, 0) AS n_units, COLUMNS('^cycles_')
FROM files LEFT JOIN contents USING (file_name) LEFT JOIN by_field USING (file_name)
LEFT JOIN cycles USING (file_name)
