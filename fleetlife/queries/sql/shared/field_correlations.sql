-- Every ordered pair of fields, over the train rows that hold both.
WITH v AS (
    SELECT * REPLACE (CASE WHEN isfinite(x) THEN x END AS x)
    FROM {field_values} WHERE split = 'train'
)
SELECT a.dataset, a.feature AS feature_a, b.feature AS feature_b,
       a.position AS position_a, b.position AS position_b,
       count(a.x + b.x) AS n,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN corr(a.x, b.x) END AS r
FROM v a JOIN v b USING (row_id)
GROUP BY ALL
