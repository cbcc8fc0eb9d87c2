-- The hourly cost of trades against the mid price just before them.
WITH updates AS (
  SELECT DISTINCT * REPLACE (coalesce(is_snapshot, false) AS is_snapshot) FROM book_updates
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL
    AND side IN ('bid', 'ask') AND price > 0 AND amount >= 0
),
lives AS (
  SELECT exchange, symbol, side, price, amount, timestamp AS since,
         least(lead(timestamp) OVER (PARTITION BY exchange, symbol, side, price ORDER BY timestamp, update_id),
               min(timestamp) FILTER (is_snapshot) OVER (
                   PARTITION BY exchange, symbol ORDER BY timestamp RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
               9223372036854775807) AS until
  FROM updates
),
quotes AS (
  SELECT m.exchange, m.symbol, m.timestamp,
         max(price) FILTER (side = 'bid') AS bid_price, arg_max(amount, price) FILTER (side = 'bid') AS bid_amount,
         min(price) FILTER (side = 'ask') AS ask_price, arg_min(amount, price) FILTER (side = 'ask') AS ask_amount
  FROM (SELECT DISTINCT exchange, symbol, timestamp FROM updates) m
  LEFT JOIN (SELECT * FROM lives WHERE amount > 0) l
    ON l.exchange = m.exchange AND l.symbol = m.symbol AND m.timestamp >= since AND m.timestamp < until
  GROUP BY ALL
),
used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
matched AS (
  SELECT t.*, (bid_price + ask_price) / 2 AS mid
  FROM used t ASOF JOIN quotes q ON t.exchange = q.exchange AND t.symbol = q.symbol AND t.timestamp > q.timestamp
  WHERE bid_price < ask_price
)
SELECT exchange, symbol, timestamp - (timestamp % 3_600_000_000 + 3_600_000_000) % 3_600_000_000 AS hour_us,
       count(*) AS matched_count, sum(amount * 2e4 * abs(price - mid) / mid) / sum(amount) AS spread_bps
FROM matched GROUP BY ALL
