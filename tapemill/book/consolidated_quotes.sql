-- Each asset's best bid and ask among its markets that were heard from in the last five minutes.
WITH updates AS (
  SELECT DISTINCT * REPLACE (coalesce(is_snapshot, false) AS is_snapshot) FROM book_updates
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL
    AND side IN ('bid', 'ask') AND price > 0 AND amount >= 0
),
lives AS (
  SELECT exchange, symbol, side, price, amount, timestamp AS since,
         least(lead(timestamp) OVER (PARTITION BY exchange, symbol, side, price ORDER BY timestamp, update_id),
               min(timestamp) FILTER (is_snapshot) OVER (
                   PARTITION BY exchange, symbol ORDER BY timestamp RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
               9223372036854775807) AS until
  FROM updates
),
quotes AS (
  SELECT m.exchange, m.symbol, m.timestamp,
         max(price) FILTER (side = 'bid') AS bid_price, arg_max(amount, price) FILTER (side = 'bid') AS bid_amount,
         min(price) FILTER (side = 'ask') AS ask_price, arg_min(amount, price) FILTER (side = 'ask') AS ask_amount
  FROM (SELECT DISTINCT exchange, symbol, timestamp FROM updates) m
  LEFT JOIN (SELECT * FROM lives WHERE amount > 0) l
    ON l.exchange = m.exchange AND l.symbol = m.symbol AND m.timestamp >= since AND m.timestamp < until
  GROUP BY ALL
),
listed AS (
  SELECT exchange, symbol, base_asset, quote_asset, kind FROM instruments
  WHERE base_asset IS NOT NULL AND quote_asset IS NOT NULL
),
asked AS (
  SELECT * FROM listed
  JOIN (SELECT DISTINCT base_asset, quote_asset, kind, timestamp FROM quotes JOIN listed USING (exchange, symbol))
  USING (base_asset, quote_asset, kind)
),
live AS (
  SELECT a.*, bid_price AS bid, bid_amount AS bid_size, ask_price AS ask, ask_amount AS ask_size,
         max(bid_price) OVER w AS best_bid, min(ask_price) OVER w AS best_ask
  FROM asked a ASOF JOIN quotes q ON a.exchange = q.exchange AND a.symbol = q.symbol AND a.timestamp >= q.timestamp
  WHERE a.timestamp - q.timestamp <= 300_000_000
  WINDOW w AS (PARTITION BY base_asset, quote_asset, kind, a.timestamp)
)
SELECT base_asset, quote_asset, kind, timestamp, count(*) AS market_count, max(bid) AS bid_price,
       sum(bid_size) FILTER (bid = best_bid) AS bid_amount, min(exchange) FILTER (bid = best_bid) AS bid_exchange,
       min(ask) AS ask_price, sum(ask_size) FILTER (ask = best_ask) AS ask_amount,
       min(exchange) FILTER (ask = best_ask) AS ask_exchange, coalesce(max(bid) > min(ask), false) AS crossed
FROM live GROUP BY ALL
