-- Dollar bars with one CVD per tier over all markets.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
bars AS (
  SELECT exchange, symbol, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, sum(price * amount) AS notional,
         sign(2 * count(*) FILTER (side = 'buy') - count(*)) * sum(price * amount) AS flow
  FROM used JOIN instruments USING (exchange, symbol) WHERE quote_asset = 'USD' GROUP BY ALL
),
tiered AS (
  SELECT *, CASE WHEN round(notional, 8) < 1000 THEN 1 WHEN round(notional, 8) < 5000 THEN 2
                 WHEN round(notional, 8) < 10000 THEN 3 ELSE 4 END AS tier
  FROM bars
)
SELECT *, sum(flow) OVER (PARTITION BY tier ORDER BY time_us) AS cvd FROM tiered
