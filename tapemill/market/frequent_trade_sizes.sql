-- The amounts of at least 1 percent of a market's trades.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
)
SELECT exchange, symbol, amount, count(*) AS count_estimate,
       CAST(sum(count(*)) OVER (PARTITION BY exchange, symbol) AS BIGINT) AS market_trades
FROM used GROUP BY 1, 2, 3 QUALIFY 100 * count_estimate >= market_trades
