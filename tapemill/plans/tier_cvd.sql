-- Running volume, CVD and its z-score per tier, all markets merged.
WITH bars AS (
  SELECT timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us,
         sum(amount) AS sum_size, round(sum(amount), 8) AS size, avg(price) AS mean_price,
         sum(price * amount) AS sum_size_usd, count(*) FILTER (side = 'buy') AS sum_side
  FROM trades WHERE timestamp IS NOT NULL GROUP BY ALL
),
tiered AS (
  SELECT * EXCLUDE (size), sum_side AS side_new, side_new * sum_size AS size_new,
         CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier
  FROM bars WHERE tier IS NOT NULL
),
running AS (
  SELECT *, sum(sum_size) OVER w AS cum_sum, sum(size_new) OVER w AS cum_sum_cvd
  FROM tiered WINDOW w AS (PARTITION BY tier ORDER BY time_us)
)
SELECT *,
       (cum_sum_cvd - avg(cum_sum_cvd) OVER s) / nullif(stddev_samp(cum_sum_cvd) OVER s, 0)
         AS cum_sum_cvd_normalized
FROM running WINDOW s AS (PARTITION BY tier)
