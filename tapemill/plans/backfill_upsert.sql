-- The tape with each trade's newest delivery in place of its recorded rows.
WITH newest AS (
  SELECT * FROM backfill_trades WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND id IS NOT NULL
  QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY exchange, symbol, id)
),
repaired AS (
  SELECT * FROM trades ANTI JOIN newest USING (exchange, symbol, id)
  UNION ALL BY NAME
  SELECT * FROM newest
)
SELECT * FROM repaired
