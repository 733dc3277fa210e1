WITH v AS (
    SELECT dataset, feature, split, CASE WHEN isfinite(x) THEN x END AS x
    FROM {field_values} WHERE position >= 2
), shares AS (
    SELECT *,
           count(x) FILTER (split = 'train') OVER up_to_x
               / nullif(count(x) FILTER (split = 'train') OVER field, 0)
           - count(x) FILTER (split = 'test') OVER up_to_x
               / nullif(count(x) FILTER (split = 'test') OVER field, 0) AS gap
    FROM v
    WINDOW field AS (PARTITION BY dataset, feature),
           up_to_x AS (PARTITION BY dataset, feature ORDER BY x)
)
SELECT dataset, feature, count(x) FILTER (split = 'train') AS n_train,
       count(x) FILTER (split = 'test') AS n_test, favg(x) FILTER (split = 'train') AS train_mean,
       favg(x) FILTER (split = 'test') AS test_mean, max(abs(gap)) AS ks
FROM shares
GROUP BY ALL
HAVING count(DISTINCT split) = 2
