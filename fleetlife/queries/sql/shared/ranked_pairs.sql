-- Each pair of sensors with a defined correlation.
SELECT dataset, feature_a, feature_b, r, r > 0.9 AS high_positive, abs(r) > 0.9 AS high_absolute,
       CAST(row_number() OVER (
           PARTITION BY dataset ORDER BY round(r, 9) DESC, position_a, position_b
       ) AS INTEGER) AS rank
FROM {field_correlations}
WHERE feature_a LIKE 'sensor%' AND position_a < position_b AND r IS NOT NULL
