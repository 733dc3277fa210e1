WITH RECURSIVE links AS (
    SELECT dataset, feature_a AS feature, position_a - 4 AS a, position_b - 4 AS b
    FROM {field_correlations}
    WHERE least(position_a, position_b) > 4 AND (position_a = position_b OR abs(r) > 0.9)
), reachable AS (
    SELECT dataset, a, b FROM links
    UNION
    SELECT r.dataset, r.a, l.b FROM reachable r JOIN links l ON l.dataset = r.dataset AND l.a = r.b
)
SELECT dataset, feature, group_id, group_size, n_links,
       row_number() OVER (PARTITION BY dataset, group_id ORDER BY n_links DESC, a) = 1 AS is_kept
FROM (SELECT dataset, a, min(b) AS group_id, CAST(count(*) AS INTEGER) AS group_size
      FROM reachable GROUP BY ALL)
JOIN (SELECT dataset, feature, a, CAST(count(*) - 1 AS INTEGER) AS n_links FROM links GROUP BY ALL)
    USING (dataset, a)
