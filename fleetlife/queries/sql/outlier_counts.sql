SELECT * FROM {ranked_outliers}
