-- The ten best levels of each side after every five minutes with an update.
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
intervals AS (
  SELECT exchange, symbol, timestamp - (timestamp % 300_000_000 + 300_000_000) % 300_000_000 AS start_us,
         max(timestamp) AS last_us
  FROM updates GROUP BY ALL
)
SELECT exchange, symbol, start_us, side, CAST(row_number() OVER w AS INTEGER) AS level_no, price, amount,
       sum(amount) OVER w AS cum_amount
FROM intervals JOIN lives USING (exchange, symbol)
WHERE amount > 0 AND last_us >= since AND last_us < until
WINDOW w AS (PARTITION BY exchange, symbol, start_us, side ORDER BY if(side = 'bid', -price, price))
QUALIFY level_no <= 10
