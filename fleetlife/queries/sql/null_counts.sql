SELECT dataset, feature, count(*) - count(x) AS n_null
FROM {field_values} WHERE split = 'train'
GROUP BY ALL
