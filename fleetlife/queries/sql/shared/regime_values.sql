-- Sensor values with the operating regime of their reading.
SELECT *, TRY_CAST(floor(setting_1 + 0.5) AS BIGINT) AS regime_1,
       TRY_CAST(floor(setting_2 + 0.5) AS BIGINT) AS regime_2,
       TRY_CAST(floor(setting_3 + 0.5) AS BIGINT) AS regime_3,
       regime_1 IS NOT NULL AND regime_2 IS NOT NULL AND regime_3 IS NOT NULL AS has_regime
FROM {sensor_values}
