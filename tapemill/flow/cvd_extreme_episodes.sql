-- Runs of bars in which a market's tier CVD stays beyond two deviations.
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
),
marked AS (
  SELECT *, CASE WHEN z > 2 THEN 1 WHEN z < -2 THEN -1 END AS beyond,
         row_number() OVER (PARTITION BY exchange, symbol, tier ORDER BY time_us)
         - row_number() OVER (PARTITION BY exchange, symbol, tier, beyond ORDER BY time_us) AS run
  FROM scored
)
SELECT exchange, symbol, tier, min(time_us) AS start_us, max(time_us) AS end_us, beyond AS direction,
       count(*) AS bar_count, arg_max(z, abs(z)) AS peak_z
FROM marked WHERE beyond IS NOT NULL GROUP BY exchange, symbol, tier, beyond, run
