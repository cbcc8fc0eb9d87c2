-- Each market's ten largest bars per day.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
bars AS (
  SELECT exchange, symbol, DATE '1970-01-01' + CAST(floor(timestamp / 86400e6) AS INTEGER) AS day,
         timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, sum(amount) AS amount, round(sum(amount), 8) AS size,
         count(*) AS trade_count, count(*) FILTER (side = 'buy') AS buy_count,
         min(price) AS low_price, max(price) AS high_price
  FROM used GROUP BY ALL
)
SELECT * EXCLUDE (amount), size / sum(amount) OVER (PARTITION BY exchange, symbol, day) AS day_share,
       CAST(row_number() OVER (PARTITION BY exchange, symbol, day ORDER BY size DESC, time_us) AS INTEGER) AS place
FROM bars QUALIFY place <= 10
