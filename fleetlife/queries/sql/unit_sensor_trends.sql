SELECT dataset, unit_id, feature, count(x) AS n,
       CASE WHEN count(DISTINCT cycle) FILTER (x IS NOT NULL) > 1
            THEN if(min(x) = max(x), 0, regr_slope(x, cycle)) END AS slope,
       favg(x) - slope * regr_avgx(x, cycle) AS intercept,
       CASE WHEN slope IS NOT NULL AND min(x) < max(x) THEN corr(x, cycle) END AS r
FROM {sensor_values} WHERE rul IS NOT NULL
GROUP BY dataset, unit_id, feature
