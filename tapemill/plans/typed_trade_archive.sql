-- Every trade with its buy flag, notional, millisecond and day.
SELECT exchange, symbol, timestamp, local_timestamp, id, if(side = 'buy', 1, 0) AS side, price,
       amount AS size, price * amount AS size_usd, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us,
       DATE '1970-01-01' + CAST(floor(timestamp / 86400e6) AS INTEGER) AS day
FROM trades
