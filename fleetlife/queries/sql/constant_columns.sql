SELECT dataset, feature, position, min(x) AS value
FROM {field_values} WHERE split = 'train'
GROUP BY ALL
HAVING count(DISTINCT x) = 1
