SELECT dataset, feature, count(DISTINCT x) AS n_distinct, n_distinct = 1 AS is_constant
FROM {field_values} WHERE split = 'train'
GROUP BY dataset, feature
