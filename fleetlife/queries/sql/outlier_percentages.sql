SELECT dataset, feature, pct, rank FROM {ranked_outliers}
