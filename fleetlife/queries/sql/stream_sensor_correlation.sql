WITH v AS {message_values}
SELECT a.dataset, a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN corr(a.x, b.x) END AS r
FROM v a JOIN v b ON a.message_id = b.message_id AND a.number < b.number
GROUP BY ALL
