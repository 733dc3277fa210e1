WITH scores AS (
    SELECT row_id, dataset, unit_id, cycle, feature, x,
           CASE WHEN NOT has_regime THEN NULL
                WHEN min(x) OVER regime = max(x) OVER regime THEN 0 * x
                ELSE (x - favg(x) OVER regime) / stddev_pop(x) OVER regime END AS z
    FROM {regime_values}
    WINDOW regime AS (PARTITION BY dataset, regime_1, regime_2, regime_3, feature)
), steps AS (
    SELECT *, z - lag(z) OVER history AS up, z - lead(z) OVER history AS down
    FROM scores WHERE unit_id IS NOT NULL AND cycle IS NOT NULL
    WINDOW history AS (PARTITION BY dataset, unit_id, feature ORDER BY cycle, row_id)
)
SELECT * EXCLUDE (x, up, down), sign(up) * least(abs(up), abs(down)) AS height
FROM steps
SEMI JOIN (SELECT dataset, feature FROM steps GROUP BY ALL HAVING count(DISTINCT x) > 2)
    USING (dataset, feature)
WHERE up > 5 AND down > 5 OR up < -5 AND down < -5
