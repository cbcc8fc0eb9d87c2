-- Each usable trade once, in its newest version, without far-off prints and with its side repaired.
WITH versions AS (
  SELECT * FROM trades
  UNION ALL BY NAME
  SELECT * FROM backfill_trades WHERE id IS NOT NULL
),
repaired AS (
  SELECT * FROM versions
  QUALIFY id IS NULL OR row_number() OVER (
      PARTITION BY exchange, symbol, id
      ORDER BY delivery_id DESC NULLS LAST, local_timestamp NULLS LAST, timestamp NULLS LAST, price NULLS LAST,
               amount NULLS LAST, side NULLS LAST) = 1
),
sound AS (
  SELECT * FROM repaired
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
  WINDOW g AS (PARTITION BY exchange, symbol, floor(timestamp / 900e6))
  QUALIFY count(*) OVER g < 5 OR round(abs(price / median(price) OVER g - 1), 8) <= 0.05
),
ordered AS (
  SELECT *, lag(price) OVER w AS previous, row_number() OVER w AS place
  FROM sound WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp, id NULLS FIRST, price)
),
moved AS (
  SELECT *, lower(trim(side, ' ')) AS word,
         last_value(nullif(previous, price) IGNORE NULLS) OVER (PARTITION BY exchange, symbol ORDER BY place)
           AS prior_price
  FROM ordered
)
SELECT exchange, symbol, timestamp, local_timestamp, id, price, amount, delivery_id,
       CASE WHEN word IN ('buy', 'sell') THEN word
            WHEN price > prior_price THEN 'buy' WHEN price < prior_price THEN 'sell' END AS side,
       CASE WHEN moved.side IN ('buy', 'sell') THEN 'recorded' WHEN word IN ('buy', 'sell') THEN 'respelled'
            WHEN prior_price IS NOT NULL THEN 'tick_rule' END AS side_source
FROM moved
