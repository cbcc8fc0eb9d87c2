-- Each asset's hourly dollar turnover, delta and CVD per kind of market.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
hourly AS (
  SELECT base_asset, kind, timestamp - (timestamp % 3_600_000_000 + 3_600_000_000) % 3_600_000_000 AS hour_us,
         count(DISTINCT exchange) AS venue_count, sum(price * amount) AS notional,
         sum(price * if(side = 'buy', amount, -amount)) AS delta
  FROM used JOIN instruments USING (exchange, symbol)
  WHERE quote_asset = 'USD' AND base_asset IS NOT NULL GROUP BY ALL
)
SELECT *, sum(delta) OVER (PARTITION BY base_asset, kind ORDER BY hour_us) AS cvd FROM hourly
