SELECT dataset, unit_id, lifetime AS old_lifetime, new_lifetime, count(*) AS n_relabelled,
       count(*) FILTER (stage_order IS DISTINCT FROM CASE
           WHEN progress < 0 THEN NULL WHEN progress <= 0.2e0 THEN 0
           WHEN progress <= 0.8e0 THEN 1 WHEN progress <= 1 THEN 2 END) AS n_restaged
FROM (
    SELECT *, cycle / nullif(new_lifetime, 0) AS progress
    FROM {readings}
    JOIN (SELECT dataset, unit_id, max(cycle) AS new_lifetime FROM reading_feed GROUP BY ALL)
        USING (dataset, unit_id)
    WHERE cycle IS NOT NULL AND new_lifetime > lifetime
)
GROUP BY ALL
