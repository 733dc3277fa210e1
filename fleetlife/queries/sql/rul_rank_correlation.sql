WITH v AS {sensor_values},
ranked AS (
    SELECT dataset, feature,
           rank() OVER (PARTITION BY dataset, feature ORDER BY x)
               + (count(*) OVER (PARTITION BY dataset, feature, x) - 1) / 2 AS a,
           rank() OVER (PARTITION BY dataset, feature ORDER BY rul)
               + (count(*) OVER (PARTITION BY dataset, feature, rul) - 1) / 2 AS b
    FROM v WHERE x IS NOT NULL AND rul IS NOT NULL
)
SELECT dataset, feature, count(a) AS n,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rho
FROM (SELECT DISTINCT dataset, feature FROM v) LEFT JOIN ranked USING (dataset, feature)
GROUP BY ALL
