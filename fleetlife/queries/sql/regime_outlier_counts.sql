SELECT dataset, regime_1, regime_2, regime_3, feature, count(*) AS n_rows, q1, q3,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9)
           AS n_outliers,
       100 * n_outliers / n_rows AS pct
FROM (
    SELECT *, quantile_cont(x, 0.25) OVER regime AS q1, quantile_cont(x, 0.75) OVER regime AS q3
    FROM {regime_values} WHERE has_regime
    WINDOW regime AS (PARTITION BY dataset, regime_1, regime_2, regime_3, feature)
)
GROUP BY dataset, regime_1, regime_2, regime_3, feature, q1, q3
