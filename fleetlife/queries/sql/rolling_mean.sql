SELECT * EXCLUDE (diff) FROM {smoothed}
