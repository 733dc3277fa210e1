SELECT 'train' AS split, dataset, count(*) AS n_rows, 26 AS n_cols FROM train_readings GROUP BY ALL
UNION ALL
SELECT 'test', dataset, count(*), 26 FROM test_readings GROUP BY ALL
