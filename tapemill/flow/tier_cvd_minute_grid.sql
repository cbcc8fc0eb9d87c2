-- The z-score of each tier's signed CVD at the end of every minute.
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
),
scored AS (
  SELECT tier, time_us, (cvd - avg(cvd) OVER s) / nullif(stddev_samp(cvd) OVER s, 0) AS z
  FROM running WINDOW s AS (PARTITION BY tier)
),
minutes AS (
  SELECT day_us, day_us + 60_000_000 * unnest(range(1440)) AS minute_us
  FROM (SELECT DISTINCT time_us - (time_us % 86_400_000_000 + 86_400_000_000) % 86_400_000_000 AS day_us FROM bars)
),
grid AS (
  SELECT minute_us, minute_us + 60_000_000 AS end_us, unnest([1, 2, 3, 4]) AS tier FROM minutes
)
SELECT minute_us, max(z) FILTER (g.tier = 1) AS z_1, max(z) FILTER (g.tier = 2) AS z_2,
       max(z) FILTER (g.tier = 3) AS z_3, max(z) FILTER (g.tier = 4) AS z_4
FROM grid g ASOF LEFT JOIN scored s ON g.tier = s.tier AND end_us > time_us GROUP BY minute_us
