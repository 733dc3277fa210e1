SELECT dataset, feature, favg(x) FILTER (stage_order = 0) AS early_mean,
       favg(x) FILTER (stage_order = 2) AS late_mean,
       (late_mean - early_mean) / nullif(abs(early_mean), 0) AS relative_change,
       CAST(row_number() OVER (
           PARTITION BY dataset ORDER BY round(abs(relative_change), 9) DESC NULLS LAST, number
       ) AS INTEGER) AS rank
FROM {sensor_values}
GROUP BY dataset, feature, number
