WITH v AS (
    SELECT * FROM {line_values} WHERE starts_with(file_name, 'train_') AND feature LIKE 'sensor%'
), pairs AS (
    SELECT file_name, a.feature, b.feature AS other, a.x, b.x AS y
    FROM v a JOIN v b USING (file_name, line_no) WHERE a.feature <> b.feature
    UNION ALL SELECT file_name, feature, 'cycle', x, cycle FROM v
    UNION ALL SELECT file_name, feature, 'rul', x, lifetime - cycle FROM v
), correlations AS (
    SELECT file_name, feature, max(r) FILTER (other = 'cycle') AS r_cycle,
           max(r) FILTER (other = 'rul') AS r_rul,
           count(*) FILTER (other LIKE 'sensor%' AND abs(r) > 0.9) AS n_redundant
    FROM (SELECT file_name, feature, other,
                 CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
          FROM pairs WHERE x + y IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), quartiles AS (
    SELECT file_name, feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY ALL
), outliers AS (
    SELECT file_name, feature, q1, q3, count(*) AS n_rows,
           count(*) FILTER (x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9)
               AS n_outliers
    FROM v JOIN quartiles USING (file_name, feature) GROUP BY ALL
)
SELECT file_name, feature, r_cycle, r_rul, coalesce(n_redundant, 0) AS n_redundant, q1, q3,
       n_outliers, 100 * n_outliers / n_rows AS outlier_pct
FROM outliers LEFT JOIN correlations USING (file_name, feature)
