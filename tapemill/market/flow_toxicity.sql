-- The one-sided part of the volume in each market's latest fifty volume slices.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
exact AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400e6) AS INTEGER) AS day,
         timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, CAST(round(amount * 1e8) AS HUGEINT) AS units
  FROM used
),
placed AS (
  SELECT *, sum(units) OVER (PARTITION BY exchange, symbol, day) AS whole,
         coalesce(sum(units) OVER (PARTITION BY exchange, symbol, day ORDER BY time_us
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM exact
),
slices AS (
  SELECT exchange, symbol, day, CAST(if(whole = 0, 0, least(50 * earlier // whole, 49)) AS INTEGER) AS slice_no,
         min(timestamp) AS first_us, max(timestamp) AS last_us, sum(amount) AS volume,
         sum(price * amount) / sum(amount) AS vwap, sum(if(side = 'buy', amount, 0)) / sum(amount) AS buy_share
  FROM placed GROUP BY ALL
)
SELECT exchange, symbol, day, slice_no, last_us, count(*) OVER w AS window_slices,
       sum(abs(2 * buy_share - 1) * volume) OVER w / sum(volume) OVER w AS vpin
FROM slices WINDOW w AS (PARTITION BY exchange, symbol ORDER BY day, slice_no ROWS 49 PRECEDING)
