-- Each tier's signed CVD scored against its trailing hour.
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
  SELECT *, sum(flow) OVER (PARTITION BY tier ORDER BY time_us) AS cvd FROM bars
)
SELECT tier, time_us, cvd, count(*) OVER w AS window_bars,
       if(stddev_samp(cvd) OVER w >= 1e-6, (cvd - avg(cvd) OVER w) / stddev_samp(cvd) OVER w, NULL) AS z
FROM running
WINDOW w AS (PARTITION BY tier ORDER BY time_us RANGE BETWEEN 3_600_000_000 PRECEDING AND CURRENT ROW)
