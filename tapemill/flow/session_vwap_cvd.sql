-- Each market's volume, volume-weighted price and CVD since midnight, per millisecond.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
bars AS (
  SELECT exchange, symbol, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, sum(amount) AS volume,
         sum(price * amount) AS notional, sum(if(side = 'buy', amount, -amount)) AS delta
  FROM used GROUP BY ALL
)
SELECT exchange, symbol, time_us, sum(volume) OVER w AS session_volume,
       sum(notional) OVER w / session_volume AS session_vwap, sum(delta) OVER w AS session_cvd
FROM bars WINDOW w AS (PARTITION BY exchange, symbol, floor(time_us / 86400e6) ORDER BY time_us)
