SELECT file_name, feature, stddev_samp(diff) AS noise_std,
       favg(x) FILTER (progress BETWEEN 0 AND 0.2e0) AS early_life,
       favg(x) FILTER (progress > 0.2e0 AND progress <= 0.8e0) AS mid_life,
       favg(x) FILTER (progress > 0.8e0 AND progress <= 1) AS late_life,
       (late_life - early_life) / nullif(abs(early_life), 0) AS relative_change
FROM (
    SELECT *, cycle / nullif(lifetime, 0) AS progress,
           x - lag(x) OVER (PARTITION BY file_name, unit_id, feature ORDER BY cycle, line_no)
               AS diff
    FROM {line_values}
    WHERE starts_with(file_name, 'train_') AND feature LIKE 'sensor%'
      AND unit_id IS NOT NULL AND cycle IS NOT NULL
)
GROUP BY file_name, feature
