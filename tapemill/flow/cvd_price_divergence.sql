-- Hours in which a tier's flow and the price went opposite ways.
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
prices AS (
  SELECT exchange, symbol, timestamp - (timestamp % 3_600_000_000 + 3_600_000_000) % 3_600_000_000 AS hour_us,
         last(price ORDER BY timestamp, id NULLS FIRST, price)
         / first(price ORDER BY timestamp, id NULLS FIRST, price) - 1 AS price_change
  FROM used GROUP BY ALL
),
flows AS (
  SELECT exchange, symbol, time_us - (time_us % 3_600_000_000 + 3_600_000_000) % 3_600_000_000 AS hour_us,
         tier, round(sum(flow), 6) AS delta
  FROM bars WHERE tier IS NOT NULL GROUP BY ALL
)
SELECT * FROM flows JOIN prices USING (exchange, symbol, hour_us) WHERE sign(delta) * sign(price_change) < 0
