-- Outliers per dataset and sensor.
SELECT dataset, feature, count(*) FILTER (is_low OR is_high) AS n_outliers,
       100 * n_outliers / count(*) AS pct,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY n_outliers DESC, number) AS INTEGER)
           AS rank
FROM {fenced_values}
GROUP BY dataset, feature, number
