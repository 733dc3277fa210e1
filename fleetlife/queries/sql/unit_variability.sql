WITH v AS (
    SELECT dataset, unit_id, feature, CASE WHEN unit_id IS NOT NULL THEN x END AS y,
           favg(y) OVER (PARTITION BY dataset, feature, unit_id) + 0 * y AS unit_mean,
           favg(y) OVER (PARTITION BY dataset, feature) AS overall_mean
    FROM {sensor_values}
)
SELECT dataset, feature, count(y) AS n, count(DISTINCT unit_id) FILTER (y IS NOT NULL) AS n_units,
       if(min(y) = max(y), 0, avg((y - unit_mean) ** 2)) AS within_var,
       if(min(y) = max(y), 0, avg((unit_mean - overall_mean) ** 2)) AS between_var,
       between_var / nullif(within_var + between_var, 0) AS between_share
FROM v
GROUP BY dataset, feature
