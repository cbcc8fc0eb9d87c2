-- The book just before each snapshot against the book after it, level by level.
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
snapshots AS (
  SELECT exchange, symbol, timestamp,
         timestamp - lag(timestamp) OVER (PARTITION BY exchange, symbol ORDER BY timestamp) AS silence_us
  FROM updates GROUP BY exchange, symbol, timestamp QUALIFY bool_or(is_snapshot) AND silence_us IS NOT NULL
),
levels AS (
  SELECT s.*, side, price, sum(if(since < timestamp, amount, 0)) AS before, sum(if(until > timestamp, amount, 0)) AS after
  FROM snapshots s JOIN lives l ON l.exchange = s.exchange AND l.symbol = s.symbol AND timestamp BETWEEN since AND until
  GROUP BY ALL
)
SELECT exchange, symbol, timestamp, count(*) FILTER (before > 0 AND after = before) AS matched_levels,
       count(*) FILTER (before > 0 AND after > 0 AND after <> before) AS changed_levels,
       count(*) FILTER (before = 0 AND after > 0) AS missing_levels,
       count(*) FILTER (before > 0 AND after = 0) AS stale_levels, sum(abs(after - before)) AS amount_error, silence_us
FROM levels GROUP BY ALL
