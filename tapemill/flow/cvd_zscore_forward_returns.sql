-- The mean ratio of the price five minutes on, per tier and whole z-score.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
sized AS (
  SELECT exchange, symbol, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us,
         round(sum(amount), 8) AS size, avg(price) AS price,
         sign(2 * count(*) FILTER (side = 'buy') - count(*)) AS direction
  FROM used GROUP BY ALL
),
bars AS (
  SELECT *, direction * size AS flow,
         CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier
  FROM sized
),
running AS (
  SELECT *, sum(flow) OVER (PARTITION BY exchange, symbol, tier ORDER BY time_us) AS cvd
  FROM bars WHERE tier IS NOT NULL
),
scored AS (
  SELECT *, round((cvd - avg(cvd) OVER s) / nullif(stddev_samp(cvd) OVER s, 0), 6) AS z
  FROM running WINDOW s AS (PARTITION BY exchange, symbol, tier)
)
SELECT a.tier, CAST(floor(z) AS INTEGER) AS z_floor, count(*) AS bar_count, avg(later.price / a.price) AS mean_ratio
FROM scored a ASOF JOIN bars later
  ON a.exchange = later.exchange AND a.symbol = later.symbol AND a.time_us + 300_000_000 >= later.time_us
WHERE z IS NOT NULL GROUP BY ALL
