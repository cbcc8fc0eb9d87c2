-- The daily return of following each tier's trailing z-score, filled at the next sound price after each signal.
WITH bars AS (
  SELECT exchange, symbol, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, round(sum(amount), 8) AS size,
         sign(2 * count(*) FILTER (side = 'buy') - count(*)) AS direction,
         first(price ORDER BY timestamp, id NULLS FIRST, price) AS price
  FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
  GROUP BY ALL
),
judged AS (
  SELECT *, CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS own_tier,
         count(*) OVER w < 2 OR round(abs(price / quantile_disc(price, 0.5) OVER w - 1), 8) <= 0.05 AS sound
  FROM bars WINDOW w AS (PARTITION BY exchange, symbol ORDER BY time_us ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
intervals AS (
  SELECT exchange, symbol, DATE '1970-01-01' + CAST(floor(time_us / 86400e6) AS INTEGER) AS day, tier,
         CAST(floor(time_us / 300e6) AS BIGINT) AS slot, sum(if(own_tier = tier, direction * size, 0)) AS flow,
         arg_min(price, time_us) FILTER (sound) AS fill_price, arg_max(price, time_us) FILTER (sound) AS close_price
  FROM (SELECT *, unnest([1, 2, 3, 4]) AS tier FROM judged) GROUP BY ALL
),
series AS (SELECT *, sum(flow) OVER (PARTITION BY exchange, symbol, day, tier ORDER BY slot) AS cvd FROM intervals),
scored AS (
  SELECT *, if(stddev_samp(cvd) OVER w >= 1e-6, round((cvd - avg(cvd) OVER w) / stddev_samp(cvd) OVER w, 6), 0) AS z
  FROM series WINDOW w AS (PARTITION BY exchange, symbol, day, tier ORDER BY slot RANGE 11 PRECEDING)
),
wanted AS (
  SELECT *, lag(if(abs(z) > 1.5, sign(z), 0), 1, 0) OVER (PARTITION BY exchange, symbol, day, tier ORDER BY slot) AS held
  FROM scored
),
orders AS (
  SELECT *, 1e4 * ln(coalesce(lead(fill_price) OVER w, close_price) / fill_price) AS move,
         abs(held - lag(held, 1, 0) OVER w) + if(lead(slot) OVER w IS NULL, abs(held), 0) AS traded
  FROM wanted WHERE fill_price IS NOT NULL WINDOW w AS (PARTITION BY exchange, symbol, day, tier ORDER BY slot)
)
SELECT exchange, symbol, day, tier, count(*) AS interval_count, count(*) FILTER (held <> 0) AS held_count,
       CAST(sum(traded) AS BIGINT) AS turnover, sum(held * move) AS gross_bps, gross_bps - 2 * turnover AS net_bps
FROM orders GROUP BY exchange, symbol, day, tier
