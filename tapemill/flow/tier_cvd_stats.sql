-- Each tier's closing totals and the mean and deviation of its CVD.
WITH sized AS (
  SELECT timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, round(sum(amount), 8) AS size,
         count(*) AS trade_count, count(*) FILTER (side = 'buy') AS buys
  FROM trades WHERE timestamp IS NOT NULL GROUP BY ALL
),
bars AS (
  SELECT *, sign(2 * buys - trade_count) * size AS flow,
         CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier
  FROM sized WHERE tier IS NOT NULL
),
running AS (
  SELECT *, sum(size * buys) OVER (PARTITION BY tier ORDER BY time_us) AS cvd FROM bars
)
SELECT tier, count(time_us) AS bar_count, sum(size) AS volume, arg_max(cvd, time_us) AS last_cvd,
       avg(cvd) AS mean_cvd, stddev_samp(cvd) AS std_cvd
FROM (SELECT unnest([1, 2, 3, 4]) AS tier) LEFT JOIN running USING (tier) GROUP BY tier
