-- Bars, trades and volume per day and fate.
WITH bars AS (
  SELECT timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, count(*) AS trades, sum(amount) AS amount,
         round(sum(amount), 8) AS size
  FROM trades GROUP BY ALL
)
SELECT DATE '1970-01-01' + CAST(floor(time_us / 86400e6) AS INTEGER) AS day,
       CASE WHEN time_us IS NULL THEN 'no_time' WHEN size IS NULL THEN 'no_size'
            WHEN size < 1 THEN 'tier_1' WHEN size < 5 THEN 'tier_2' WHEN size < 10 THEN 'tier_3'
            WHEN size = 10 THEN 'size_ten' ELSE 'tier_4' END AS fate,
       count(time_us) AS bar_count, CAST(sum(trades) AS BIGINT) AS trade_count, sum(amount) AS volume
FROM bars GROUP BY ALL
