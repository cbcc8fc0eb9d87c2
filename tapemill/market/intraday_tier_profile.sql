-- Each tier's volume per market and hour of the day.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
sized AS (
  SELECT exchange, symbol, timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us,
         round(sum(amount), 8) AS size, avg(price) AS price,
         sign(2 * count(*) FILTER (side = 'buy') - count(*)) AS direction
  FROM used GROUP BY ALL
),
bars AS (
  SELECT *, direction * size AS flow,
         CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier
  FROM sized
)
SELECT exchange, symbol, CAST(hour(make_timestamp(time_us)) AS INTEGER) AS hour_of_day,
       count(DISTINCT floor(time_us / 86400e6)) AS day_count,
       sum(if(tier = 1, size, 0)) AS volume_1, sum(if(tier = 2, size, 0)) AS volume_2,
       sum(if(tier = 3, size, 0)) AS volume_3, sum(if(tier = 4, size, 0)) AS volume_4,
       sum(size) / nullif(sum(sum(size)) OVER (PARTITION BY exchange, symbol), 0) AS hour_share
FROM bars WHERE tier IS NOT NULL GROUP BY 1, 2, 3
