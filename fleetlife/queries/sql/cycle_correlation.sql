SELECT dataset, feature_a AS feature, r,
       CAST(row_number() OVER (
           PARTITION BY dataset ORDER BY round(r, 9) NULLS LAST, position_a
       ) AS INTEGER) AS rank
FROM {field_correlations} WHERE feature_b = 'cycle'
