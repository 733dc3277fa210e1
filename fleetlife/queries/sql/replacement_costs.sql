WITH units AS (SELECT * FROM {unit_ages} WHERE age >= 1),
steps AS (
    SELECT *, lag(survival, 1, 1) OVER (PARTITION BY dataset ORDER BY cycle) - survival AS failing
    FROM {survival}
), policies AS (
    SELECT dataset, cycle, 1 - survival AS failure_share,
           sum(failing * cycle) OVER (PARTITION BY dataset ORDER BY cycle) + survival * cycle
               AS mean_life,
           (survival + 5 * failure_share) / mean_life AS cost_per_cycle
    FROM steps
)
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY cost_per_cycle, cycle) = 1 AS is_best
FROM policies
