SELECT * FROM {fences}
