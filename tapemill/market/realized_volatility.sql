-- Each market's daily volatility from five-minute closes.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
closes AS (
  SELECT exchange, symbol, DATE '1970-01-01' + CAST(floor(timestamp / 86400e6) AS INTEGER) AS day,
         floor(timestamp / 300e6) AS slot, last(price ORDER BY timestamp, id NULLS FIRST, price) AS price
  FROM used GROUP BY ALL
),
moves AS (
  SELECT *, ln(price / lag(price) OVER (PARTITION BY exchange, symbol, day ORDER BY slot)) AS move FROM closes
)
SELECT exchange, symbol, day, count(move) AS return_count, sqrt(sum(move * move)) AS volatility,
       max(abs(move)) AS largest_move
FROM moves GROUP BY ALL
