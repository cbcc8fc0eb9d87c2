-- Crossed and one-sided books and pauses of the feed, per hour.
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
changes AS (
  SELECT *, timestamp - lag(timestamp) OVER w AS pause, lag(bid_price >= ask_price) OVER w AS was_crossed
  FROM quotes WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp)
)
SELECT exchange, symbol, CAST(floor(timestamp / 3600e6) AS BIGINT) * 3600000000 AS start_us,
       count(*) AS message_count, count(*) FILTER (bid_price >= ask_price) AS crossed_count,
       count(*) FILTER (bid_price IS NULL OR ask_price IS NULL) AS one_sided_count,
       CAST(sum(if(was_crossed, pause, 0)) AS BIGINT) AS crossed_us, max(pause) AS longest_pause_us
FROM changes GROUP BY ALL
