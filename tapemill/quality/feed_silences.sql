-- Pauses of over five minutes on an exchange, with the other exchanges' trades inside.
WITH used AS (
  SELECT exchange, timestamp FROM trades WHERE exchange IS NOT NULL AND timestamp IS NOT NULL
),
silences AS (
  SELECT exchange, timestamp AS start_us, lead(timestamp) OVER (PARTITION BY exchange ORDER BY timestamp) AS end_us
  FROM used QUALIFY end_us - start_us > 300_000_000
)
SELECT s.*, count(u.timestamp) AS other_trades
FROM silences s LEFT JOIN used u ON u.timestamp > start_us AND u.timestamp < end_us AND u.exchange <> s.exchange
GROUP BY ALL
