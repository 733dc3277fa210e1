SELECT dataset, count(*) AS n, avg(c) AS mean, stddev_samp(c) AS std, min(c) AS min,
       quantile_cont(c, 0.25) AS p25, quantile_cont(c, 0.5) AS p50, quantile_cont(c, 0.75) AS p75,
       max(c) AS max
FROM (SELECT dataset, unit_id, count(cycle) AS c FROM train_readings
      WHERE unit_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
