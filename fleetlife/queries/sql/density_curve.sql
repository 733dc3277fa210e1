WITH points AS (
    SELECT dataset, 'lifetime' AS feature, CAST(age AS DOUBLE) AS v
    FROM {unit_ages} WHERE has_failed
    UNION ALL
    SELECT dataset, feature, v
    FROM (SELECT dataset, CAST(rul AS DOUBLE) AS rul, COLUMNS('^setting_') FROM {readings})
    UNPIVOT (v FOR feature IN (rul, setting_1, setting_2, setting_3))
), grid AS (
    SELECT dataset, feature, count(*) AS n, min(v) AS a, max(v) AS b,
           stddev_samp(v) * n ** -0.2 AS h, unnest(range(200)) AS i
    FROM points GROUP BY dataset, feature HAVING a < b
)
SELECT dataset, feature, CAST(i AS INTEGER) AS point, a + i * (b - a) / 199 AS x,
       sum(exp(-0.5 * ((a + i * (b - a) / 199 - v) / h) ** 2))
           / (n * h * sqrt(2 * pi())) AS density,
       density * n * (b - a) / if(feature = 'lifetime', 15, 30) AS scaled_count
FROM grid JOIN points USING (dataset, feature)
GROUP BY dataset, feature, i, n, a, b, h
