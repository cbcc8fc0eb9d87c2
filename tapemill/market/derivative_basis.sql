-- The hourly premium of derivative trades over their pair's latest spot price.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
listed AS (
  SELECT * FROM used JOIN instruments USING (exchange, symbol)
  WHERE base_asset IS NOT NULL AND quote_asset IS NOT NULL
),
spot AS (
  SELECT base_asset, quote_asset, timestamp, sum(price * amount) / sum(amount) AS price
  FROM listed WHERE kind = 'spot' GROUP BY ALL
),
matched AS (
  SELECT d.exchange, d.symbol, d.timestamp,
         if(d.timestamp - s.timestamp <= 60_000_000, 1e4 * (d.price / s.price - 1), NULL) AS basis
  FROM listed d ASOF LEFT JOIN spot s
    ON d.base_asset = s.base_asset AND d.quote_asset = s.quote_asset AND d.timestamp >= s.timestamp
  WHERE kind <> 'spot'
)
SELECT exchange, symbol, timestamp - (timestamp % 3_600_000_000 + 3_600_000_000) % 3_600_000_000 AS hour_us,
       count(*) AS trade_count, count(basis) AS matched_count, avg(basis) AS mean_basis
FROM matched GROUP BY ALL
