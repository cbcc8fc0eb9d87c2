-- Millisecond bars with their tier, if they have one.
WITH bars AS (
  SELECT timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, count(*) AS trade_count,
         sum(amount) AS sum_size, round(sum(amount), 8) AS size, avg(price) AS mean_price,
         sum(price * amount) AS sum_size_usd, count(*) FILTER (side = 'buy') AS sum_side
  FROM trades WHERE timestamp IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (size),
       CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier
FROM bars
