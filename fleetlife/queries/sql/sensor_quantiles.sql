SELECT dataset, feature, unnest([0.25e0, 0.75e0]) AS prob, unnest([q1, q3]) AS value FROM {fences}
