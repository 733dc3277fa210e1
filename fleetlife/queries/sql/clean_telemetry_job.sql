WITH kept AS (
    SELECT * FROM {regime_values}
    WHERE unit_id IS NOT NULL AND cycle IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dataset, unit_id, cycle)
), residuals AS (
    SELECT *,
           CASE WHEN has_regime THEN
               avg(x) OVER (PARTITION BY dataset, regime_1, regime_2, regime_3, feature)
           END AS level,
           CASE WHEN x - level IS NOT NULL THEN [cycle, x - level] END AS point
    FROM kept
), filled AS (
    SELECT *, max(point) OVER (signal ORDER BY cycle) AS a,
           min(point) OVER (signal ORDER BY cycle DESC) AS b,
           a[2] + (b[2] - a[2]) * (cycle - a[1]) / (b[1] - a[1]) AS bridged,
           coalesce(x, level + coalesce(bridged, a[2], b[2])) AS value
    FROM residuals
    WINDOW signal AS (PARTITION BY dataset, unit_id, feature)
), counted AS (
    SELECT row_id, dataset, unit_id, cycle, setting_1, setting_2, setting_3, feature, value,
           CAST(count(value) OVER reading - count(x) OVER reading AS INTEGER) AS n_filled
    FROM filled
    WINDOW reading AS (PARTITION BY row_id)
)
SELECT * EXCLUDE (n_filled), n_filled
FROM counted PIVOT (max(value) FOR feature IN (
    sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9,
    sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17,
    sensor_18, sensor_19, sensor_20, sensor_21))
