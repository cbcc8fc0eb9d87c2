-- Sides inferred from the last price move, for trades without a plain side.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
ordered AS (
  SELECT *, lag(price) OVER w AS previous, row_number() OVER w AS place
  FROM used WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp, id NULLS FIRST, price)
)
SELECT exchange, symbol, timestamp, id, side, price,
       last_value(nullif(previous, price) IGNORE NULLS) OVER (PARTITION BY exchange, symbol ORDER BY place)
         AS prior_price,
       CASE WHEN price > prior_price THEN 'buy' WHEN price < prior_price THEN 'sell' END AS inferred_side
FROM ordered QUALIFY side IS NULL OR side NOT IN ('buy', 'sell')
