SELECT dataset, feature_a, feature_b, r, rank FROM {ranked_pairs} WHERE high_absolute
