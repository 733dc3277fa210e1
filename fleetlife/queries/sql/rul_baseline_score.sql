WITH units AS {unit_ages},
errors AS (
    SELECT dataset,
           coalesce((SELECT avg(failed.age - running.age) FROM units failed
                     WHERE failed.has_failed AND failed.dataset = running.dataset
                       AND failed.age > running.age), 0) - rul AS miss
    FROM units running JOIN rul_labels USING (dataset, unit_id)
    WHERE NOT has_failed AND rul IS NOT NULL
)
SELECT dataset, count(*) AS n_units, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors
GROUP BY ALL
