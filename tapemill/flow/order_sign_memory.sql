-- The correlation of a bar's direction with that of its market's later bars.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
bars AS (
  SELECT exchange, symbol, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us,
         sign(2 * count(*) FILTER (side = 'buy') - count(*)) AS direction
  FROM used GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, symbol ORDER BY time_us) AS bar_no FROM bars
)
SELECT a.exchange, a.symbol, lag_bars, count(b.direction) AS pair_count,
       nullif(corr(a.direction, b.direction), CAST('NaN' AS DOUBLE)) AS correlation
FROM (SELECT *, unnest([1, 2, 4, 8, 16, 32, 64]) AS lag_bars FROM numbered) a
LEFT JOIN numbered b ON a.exchange = b.exchange AND a.symbol = b.symbol AND a.bar_no + lag_bars = b.bar_no
GROUP BY ALL
