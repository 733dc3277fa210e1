SELECT dataset, feature_a, feature_b, n, r FROM {field_correlations}
