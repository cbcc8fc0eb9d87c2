-- Where each day begins and ends among the bars of a tier in time order, and its closing CVD.
WITH bars AS (
  SELECT timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, sum(amount) AS total, round(total, 8) AS size,
         count(*) FILTER (side = 'buy') AS buys,
         CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier
  FROM trades WHERE timestamp IS NOT NULL GROUP BY time_us
),
lines AS (
  SELECT tier, time_us, row_number() OVER w - 1 AS line, sum(total * buys) OVER w AS cvd
  FROM bars WHERE tier IS NOT NULL WINDOW w AS (PARTITION BY tier ORDER BY time_us)
)
SELECT tier, DATE '1970-01-01' + CAST(floor(time_us / 86400e6) AS INTEGER) AS day, min(line) AS first_row,
       max(line) AS last_row, min(time_us) AS first_us, max(time_us) AS last_us, arg_max(cvd, line) AS last_cvd
FROM lines GROUP BY ALL
