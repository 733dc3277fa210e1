WITH v AS {sensor_values},
steps AS (
    SELECT *, x - lag(x) OVER (PARTITION BY dataset, unit_id, feature ORDER BY cycle, row_id)
                  AS step
    FROM v WHERE rul IS NOT NULL AND x IS NOT NULL
), units AS (
    SELECT dataset, unit_id, feature, abs(sum(sign(step))) / count(step) AS one_way,
           if(min(x) < max(x) AND abs(corr(x, cycle)) >= 1e-9, corr(x, cycle), 0) AS trend
    FROM steps GROUP BY ALL HAVING min(cycle) < max(cycle)
)
SELECT dataset, feature, count(trend) AS n_units, avg(one_way) AS monotonicity,
       avg(abs(trend)) AS trend_strength,
       greatest(count(*) FILTER (trend > 0), count(*) FILTER (trend < 0)) / nullif(n_units, 0)
           AS agreement
FROM (SELECT DISTINCT dataset, feature FROM v) LEFT JOIN units USING (dataset, feature)
GROUP BY dataset, feature
