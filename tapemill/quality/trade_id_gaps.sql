-- Ranges of ids missing from each market, with how many the backfill supplies.
WITH neighbours AS (
  SELECT exchange, symbol, id, lead(id) OVER (PARTITION BY exchange, symbol ORDER BY id) AS next_id
  FROM (SELECT DISTINCT exchange, symbol, id FROM trades
        WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND id IS NOT NULL)
)
SELECT n.exchange, n.symbol, n.id + 1 AS first_missing, next_id - 1 AS last_missing,
       next_id - n.id - 1 AS missing_count, count(DISTINCT b.id) AS recovered_count
FROM neighbours n
LEFT JOIN backfill_trades b ON b.exchange = n.exchange AND b.symbol = n.symbol AND b.id > n.id AND b.id < next_id
WHERE next_id - n.id > 1 GROUP BY ALL
