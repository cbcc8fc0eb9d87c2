-- Resting volume added and removed per market, side and minute.
WITH updates AS (
  SELECT DISTINCT * REPLACE (coalesce(is_snapshot, false) AS is_snapshot) FROM book_updates
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL
    AND side IN ('bid', 'ask') AND price > 0 AND amount >= 0
),
placed AS (
  SELECT *, lag(amount) OVER level AS held, lag(timestamp) OVER level AS held_since,
         max(timestamp) FILTER (is_snapshot) OVER (PARTITION BY exchange, symbol ORDER BY timestamp, update_id) AS cleared
  FROM updates WINDOW level AS (PARTITION BY exchange, symbol, side, price ORDER BY timestamp, update_id)
),
changes AS (
  SELECT *, amount - if(held IS NULL OR held_since < cleared, 0, held) AS change FROM placed WHERE NOT is_snapshot
),
minutes AS (
  SELECT exchange, symbol, side, timestamp - (timestamp % 60_000_000 + 60_000_000) % 60_000_000 AS minute_us,
         sum(greatest(change, 0)) AS added, sum(greatest(-change, 0)) AS removed
  FROM changes GROUP BY ALL
)
SELECT *, sum(added - removed) OVER (PARTITION BY exchange, symbol, side ORDER BY minute_us) AS balance
FROM minutes
