SELECT dataset, life_stage, feature, count(*) AS n_rows, count(*) FILTER (is_low) AS n_low,
       count(*) FILTER (is_high) AS n_high, 100 * (n_low + n_high) / n_rows AS pct
FROM {fenced_values} WHERE life_stage IS NOT NULL
GROUP BY dataset, life_stage, feature
