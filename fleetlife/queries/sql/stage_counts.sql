SELECT dataset, ['Early-life', 'Mid-life', 'Late-life'][stage + 1] AS life_stage,
       count(*) FILTER (stage_order = stage) AS n,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY n DESC, stage) AS INTEGER) AS rank
FROM (SELECT dataset, stage_order, unnest([0, 1, 2]) AS stage FROM {readings})
GROUP BY dataset, stage
