SELECT dataset, feature,
       CASE WHEN count(DISTINCT x) FILTER (rul IS NOT NULL) > 1
             AND count(DISTINCT rul) FILTER (x IS NOT NULL) > 1 THEN corr(x, rul) END AS r,
       CAST(row_number() OVER (
           PARTITION BY dataset ORDER BY round(r, 9) NULLS LAST, number
       ) AS INTEGER) AS rank
FROM {sensor_values}
GROUP BY dataset, feature, number
