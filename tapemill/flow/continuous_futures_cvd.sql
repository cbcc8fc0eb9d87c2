-- Each chain's bars of the contract that was busiest on the eve, with prices adjusted for later rolls.
WITH used AS (
  SELECT t.*, base_asset, quote_asset, expiry, [exchange, base_asset, quote_asset] AS chain,
         floor(timestamp / 86400e6) AS day
  FROM trades t JOIN instruments USING (exchange, symbol)
  WHERE timestamp IS NOT NULL AND price > 0 AND amount > 0 AND kind = 'future'
    AND base_asset IS NOT NULL AND quote_asset IS NOT NULL AND expiry IS NOT NULL
),
daily AS (
  SELECT chain, day, symbol, expiry, round(sum(amount), 6) AS volume, sum(price * amount) / sum(amount) AS vwap
  FROM used GROUP BY ALL
),
days AS (
  SELECT chain, day, lag(day) OVER w AS eve, lag(busiest) OVER w AS symbol, lag(busiest, 2) OVER w AS eve_symbol
  FROM (SELECT chain, day, first(symbol ORDER BY volume DESC, expiry, symbol) AS busiest FROM daily GROUP BY ALL)
  WINDOW w AS (PARTITION BY chain ORDER BY day)
),
rolls AS (
  SELECT d.chain, d.day, d.symbol, product(coalesce(next.vwap / former.vwap, 1)) OVER (
           PARTITION BY d.chain ORDER BY d.day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS adjustment
  FROM days d
  LEFT JOIN daily next ON next.chain = d.chain AND next.day = d.eve AND next.symbol = d.symbol
  LEFT JOIN daily former ON former.chain = d.chain AND former.day = d.eve AND former.symbol = d.eve_symbol
),
bars AS (
  SELECT exchange, base_asset, quote_asset, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, symbol, adjustment,
         avg(price) AS mean_price, sum(if(side = 'buy', amount, -amount)) AS delta
  FROM used JOIN rolls USING (chain, day, symbol) GROUP BY ALL
)
SELECT * EXCLUDE (adjustment, delta), mean_price * coalesce(adjustment, 1) AS adjusted_price,
       sum(delta) OVER (PARTITION BY exchange, base_asset, quote_asset ORDER BY time_us) AS cvd
FROM bars
