-- The Kaplan-Meier curve of the enclosing statement's units(has_failed, dataset, age).
WITH ages AS (
    SELECT dataset, age AS cycle,
           CAST(sum(count(*)) OVER (PARTITION BY dataset ORDER BY age DESC) AS BIGINT) AS n_at_risk,
           count(*) FILTER (has_failed) AS n_failed, count(*) FILTER (NOT has_failed) AS n_censored
    FROM units GROUP BY dataset, age
)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY dataset ORDER BY cycle) AS survival
FROM ages
