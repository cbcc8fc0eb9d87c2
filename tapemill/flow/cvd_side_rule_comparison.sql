-- Each market's daily volume delta under the three side rules.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
bars AS (
  SELECT exchange, symbol, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, round(sum(amount), 8) AS size,
         count(*) AS trades, count(*) FILTER (side = 'buy') AS buys, sum(if(side = 'buy', amount, -amount)) AS delta
  FROM used GROUP BY ALL
)
SELECT exchange, symbol, DATE '1970-01-01' + CAST(floor(time_us / 86400e6) AS INTEGER) AS day, sum(size) AS volume,
       sum(size * buys) AS count_delta, sum(size * sign(2 * buys - trades)) AS majority_delta,
       sum(delta) AS trade_delta, count(*) FILTER (buys > 0 AND buys < trades) AS mixed_bars
FROM bars GROUP BY ALL
