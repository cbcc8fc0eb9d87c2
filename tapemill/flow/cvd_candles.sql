-- Each tier's signed CVD as five-minute candles.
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
candles AS (
  SELECT tier, time_us - (time_us % 300_000_000 + 300_000_000) % 300_000_000 AS start_us, count(*) AS bar_count,
         max(cvd) AS high, min(cvd) AS low, arg_max(cvd, time_us) AS cvd_close
  FROM running GROUP BY ALL
)
SELECT tier, start_us, bar_count, lag(cvd_close, 1, 0) OVER (PARTITION BY tier ORDER BY start_us) AS cvd_open,
       greatest(high, cvd_open) AS cvd_high, least(low, cvd_open) AS cvd_low, cvd_close
FROM candles
