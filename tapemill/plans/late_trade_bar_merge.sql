-- The bars after late trades are merged in, with their tier before and after.
WITH marked AS (
  SELECT *, coalesce(CAST(local_timestamp AS HUGEINT) - timestamp > 10_000_000, false) AS late
  FROM trades WHERE timestamp IS NOT NULL
),
bars AS (
  SELECT timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, sum(amount) AS sum_size,
         avg(price) AS mean_price, count(*) FILTER (side = 'buy') AS sum_side,
         round(sum(amount), 8) AS size, round(sum(amount) FILTER (NOT late), 8) AS was,
         CASE WHEN NOT bool_or(late) THEN 'kept' WHEN bool_and(late) THEN 'inserted' ELSE 'updated' END AS outcome
  FROM marked GROUP BY ALL
)
SELECT time_us, sum_size, mean_price, sum_side,
       CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier,
       CASE WHEN was < 1 THEN 1 WHEN was < 5 THEN 2 WHEN was < 10 THEN 3 WHEN was > 10 THEN 4 END AS old_tier,
       outcome
FROM bars
