-- Each asset's median price over its spot and perpetual dollar markets, per minute.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
markets AS (
  SELECT base_asset, exchange, symbol, timestamp - (timestamp % 60_000_000 + 60_000_000) % 60_000_000 AS start_us,
         sum(price * amount) AS notional, sum(price * amount) / sum(amount) AS vwap
  FROM used JOIN instruments USING (exchange, symbol)
  WHERE quote_asset = 'USD' AND kind IN ('spot', 'perpetual') AND base_asset IS NOT NULL GROUP BY ALL
)
SELECT base_asset, start_us, count(*) AS market_count, median(vwap) AS index_price,
       1e4 * ln(max(vwap) / min(vwap)) AS dispersion_bps, sum(notional) AS notional
FROM markets GROUP BY ALL
