SELECT dataset, feature_a, feature_b, r
FROM {field_correlations} WHERE feature_a LIKE 'setting%' AND feature_b LIKE 'sensor%'
