-- How often each market's recorded sides agree with the tick rule, per day.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
ordered AS (
  SELECT *, lag(price) OVER w AS previous, row_number() OVER w AS place
  FROM used WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp, id NULLS FIRST, price)
),
judged AS (
  SELECT *, (side = 'buy') = (price > last_value(nullif(previous, price) IGNORE NULLS) OVER w) AS agrees
  FROM ordered WINDOW w AS (PARTITION BY exchange, symbol ORDER BY place)
)
SELECT exchange, symbol, DATE '1970-01-01' + CAST(floor(timestamp / 86400e6) AS INTEGER) AS day,
       count(*) AS trade_count, avg(if(agrees, 1, 0)) AS agreement,
       sum(if(agrees, -1, 1)) > 3 * sqrt(count(*)) AS looks_inverted
FROM judged WHERE side IN ('buy', 'sell') AND agrees IS NOT NULL GROUP BY ALL
