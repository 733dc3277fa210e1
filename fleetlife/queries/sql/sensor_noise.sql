SELECT dataset, feature, count(diff) AS n_diffs, stddev_samp(diff) AS noise_std,
       CAST(row_number() OVER (
           PARTITION BY dataset ORDER BY round(noise_std, 9) NULLS LAST, number
       ) AS INTEGER) AS rank
FROM (
    SELECT *, x - lag(x) OVER (PARTITION BY dataset, unit_id, feature ORDER BY cycle, row_id)
                  AS diff
    FROM {sensor_values} WHERE rul IS NOT NULL
)
GROUP BY dataset, feature, number
