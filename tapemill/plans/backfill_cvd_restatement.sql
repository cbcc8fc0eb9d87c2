-- Each tier's daily closing CVD before and after the backfill.
WITH newest AS (
  SELECT * FROM backfill_trades WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND id IS NOT NULL
  QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY exchange, symbol, id)
),
repaired AS (
  SELECT * FROM trades ANTI JOIN newest USING (exchange, symbol, id)
  UNION ALL BY NAME
  SELECT * FROM newest
),
sized AS (
  SELECT tape, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, round(sum(amount), 8) AS size,
         count(*) FILTER (side = 'buy') AS buys
  FROM (SELECT 'old' AS tape, * FROM trades UNION ALL BY NAME SELECT 'new' AS tape, * FROM repaired)
  WHERE timestamp IS NOT NULL GROUP BY ALL
),
daily AS (
  SELECT CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier,
         DATE '1970-01-01' + CAST(floor(time_us / 86400e6) AS INTEGER) AS day,
         sum(if(tape = 'old', size * buys, 0)) AS old_delta, sum(if(tape = 'new', size * buys, 0)) AS new_delta
  FROM sized WHERE tier IS NOT NULL GROUP BY ALL
)
SELECT tier, day, sum(old_delta) OVER w AS old_cvd, sum(new_delta) OVER w AS new_cvd,
       new_cvd - old_cvd AS shift
FROM daily WINDOW w AS (PARTITION BY tier ORDER BY day)
