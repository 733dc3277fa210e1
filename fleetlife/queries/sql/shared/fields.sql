-- The 26 fields in file order.
SELECT feature, CAST(place - 1 AS INTEGER) AS position
FROM unnest(
    ['unit_id', 'cycle', 'setting_1', 'setting_2', 'setting_3']
    || ['sensor_' || i FOR i IN range(1, 22)]
) WITH ORDINALITY AS names(feature, place)
