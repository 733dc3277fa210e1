-- Equal-width bins over the enclosing statement's points(dataset, name, bins, x).
WITH ranges AS (
    SELECT dataset, name, bins, if(min(x) = max(x), 0.5e0, 0) AS padding,
           min(x) - padding AS a, max(x) + padding AS b
    FROM points WHERE x IS NOT NULL GROUP BY dataset, name, bins
), edges AS (
    SELECT dataset, name, CAST(i AS INTEGER) AS bin, i = bins - 1 AS is_last,
           a + i * ((b - a) / bins) AS lo, if(is_last, b, a + (i + 1) * ((b - a) / bins)) AS hi
    FROM (SELECT *, unnest(range(bins)) AS i FROM ranges)
)
SELECT e.dataset, e.name, bin, lo, hi, count(*) FILTER (x >= lo AND (x < hi OR is_last)) AS n
FROM edges e JOIN points USING (dataset, name)
GROUP BY ALL
