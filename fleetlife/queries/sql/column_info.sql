SELECT split, dataset, feature, position, if(position < 2, 'bigint', 'double') AS dtype,
       count(*) AS n_rows, 26 AS n_cols, count(x) AS non_null, count(*) - count(x) AS n_null
FROM {field_values}
GROUP BY ALL
