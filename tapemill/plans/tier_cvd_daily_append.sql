-- The tier series with each bar scored against its tier through the end of its own day.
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
  SELECT DATE '1970-01-01' + CAST(floor(time_us / 86400e6) AS INTEGER) AS day, tier, time_us, size,
         sum(size) OVER w AS cum_sum, sum(size * buys) OVER w AS cum_sum_cvd
  FROM bars WINDOW w AS (PARTITION BY tier ORDER BY time_us)
)
SELECT *, (cum_sum_cvd - avg(cum_sum_cvd) OVER s) / nullif(stddev_samp(cum_sum_cvd) OVER s, 0) AS z_at_load
FROM running WINDOW s AS (PARTITION BY tier ORDER BY day)
