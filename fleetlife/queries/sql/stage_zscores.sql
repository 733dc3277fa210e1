WITH means AS (
    SELECT dataset, life_stage, stage_order, feature, favg(x) AS mean
    FROM {sensor_values} WHERE life_stage IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT *, avg(mean) OVER sensor AS m, stddev_pop(mean) OVER sensor AS s
    FROM means WINDOW sensor AS (PARTITION BY dataset, feature)
)
SELECT dataset, life_stage, stage_order, feature,
       CASE WHEN mean IS NULL THEN NULL WHEN s <= 1e-9 * abs(m) THEN 0 ELSE (mean - m) / s END AS z
FROM centred
