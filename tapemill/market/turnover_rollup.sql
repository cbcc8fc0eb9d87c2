-- Turnover by day, exchange and symbol, with subtotals and shares.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
lines AS (
  SELECT CAST(3 - grouping(day) - grouping(exchange) - grouping(symbol) AS INTEGER) AS depth, day, exchange, symbol,
         count(*) AS trade_count, sum(price * amount) AS notional,
         sum(if(side = 'buy', price * amount, 0)) AS buy_notional
  FROM (SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400e6) AS INTEGER) AS day FROM used)
  GROUP BY ROLLUP (day, exchange, symbol) HAVING count(*) > 0
)
SELECT line.*, line.notional / parent.notional AS parent_share
FROM lines line LEFT JOIN lines parent
  ON parent.depth = line.depth - 1 AND coalesce(parent.day = line.day, true)
 AND coalesce(parent.exchange = line.exchange, true)
