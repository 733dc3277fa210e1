SELECT dataset, regime_1, regime_2, regime_3, feature,
       count(x) AS n, favg(x) AS mean, stddev_samp(x) AS std,
       CASE WHEN min(x) < max(x) AND count(DISTINCT rul) FILTER (x IS NOT NULL) > 1
            THEN corr(x, rul) END AS r_rul
FROM {regime_values}
WHERE rul IS NOT NULL AND has_regime
GROUP BY ALL
