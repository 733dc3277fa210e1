SELECT dataset, unit_id, initial_mean,
       min(cycle) FILTER (cycle > 10 AND abs(rolling_mean - initial_mean) > 2 * noise + 1e-12)
           AS onset_cycle,
       max(cycle) - onset_cycle AS warning_cycles
FROM (
    SELECT *, stddev_samp(diff) OVER (PARTITION BY dataset) AS noise,
           avg(value) FILTER (cycle <= 10) OVER (PARTITION BY dataset, unit_id) AS initial_mean
    FROM {smoothed}
)
GROUP BY dataset, unit_id, initial_mean
