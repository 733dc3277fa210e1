SELECT dataset, feature, n_outliers FROM {ranked_outliers} WHERE rank = 1
