SELECT dataset, feature_a, feature_b, n, r
FROM {field_correlations} WHERE feature_a LIKE 'sensor%' AND feature_b LIKE 'sensor%'
