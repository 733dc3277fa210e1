WITH units AS {unit_ages},
curve AS {survival},
chances AS (
    SELECT dataset, unit_id, horizon,
           1 - min(survival) FILTER (cycle <= age + horizon) / min(survival) FILTER (cycle <= age)
               AS chance
    FROM (SELECT *, unnest([10, 30, 60]) AS horizon FROM units WHERE NOT has_failed)
    JOIN curve USING (dataset)
    GROUP BY ALL
)
SELECT dataset, horizon, count(*) AS n_running, sum(chance) AS expected_failures,
       sqrt(sum(chance * (1 - chance))) AS std
FROM chances
GROUP BY ALL
