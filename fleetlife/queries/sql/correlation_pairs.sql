SELECT * FROM {ranked_pairs}
