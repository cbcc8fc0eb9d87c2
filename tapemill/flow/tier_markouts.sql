-- The mean price move in a bar's direction, per market, tier and horizon.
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
asked AS (
  SELECT *, unnest([1, 60, 300]) AS horizon_s FROM bars WHERE tier IS NOT NULL AND direction <> 0
)
SELECT a.exchange, a.symbol, a.tier, horizon_s, count(*) AS bar_count,
       avg(a.direction * 1e4 * ln(later.price / a.price)) AS mean_markout
FROM asked a ASOF JOIN bars later
  ON a.exchange = later.exchange AND a.symbol = later.symbol AND a.time_us + horizon_s * 1_000_000 >= later.time_us
GROUP BY ALL
