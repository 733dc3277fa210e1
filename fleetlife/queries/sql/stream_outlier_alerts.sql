SELECT message_id, dataset, unit_id, cycle, feature, x AS value,
       if(x < lower_bound, 'low', 'high') AS side,
       if(x < lower_bound, lower_bound, upper_bound) AS fence
FROM {message_values} JOIN {fences} USING (dataset, feature)
WHERE x < lower_bound - 1e-9 OR x > upper_bound + 1e-9
