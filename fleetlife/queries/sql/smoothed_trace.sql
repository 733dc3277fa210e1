SELECT * EXCLUDE (diff), value - rolling_mean AS residual FROM {smoothed}
