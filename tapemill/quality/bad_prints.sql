-- Trades over 5 percent from their market's median price of the quarter hour.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
)
SELECT exchange, symbol, timestamp, id, price, median(price) OVER g AS median_price,
       price / median_price - 1 AS deviation
FROM used WINDOW g AS (PARTITION BY exchange, symbol, floor(timestamp / 900e6))
QUALIFY count(*) OVER g >= 5 AND round(abs(deviation), 8) > 0.05
