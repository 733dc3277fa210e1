SELECT dataset, unit_id, feature, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
       count(*) AS n_outliers, max(greatest(lower_bound - x, x - upper_bound)) AS peak_excess,
       max(rul) AS rul_at_start
FROM (
    SELECT *, cycle - dense_rank() OVER (PARTITION BY dataset, unit_id, feature ORDER BY cycle)
                  AS episode
    FROM {fenced_values} WHERE rul IS NOT NULL AND (is_low OR is_high)
)
GROUP BY dataset, unit_id, feature, episode
