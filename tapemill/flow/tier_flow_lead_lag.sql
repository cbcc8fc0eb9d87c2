-- Correlations between the tiers' minute flows at lags of 0 to 5 minutes.
WITH sized AS (
  SELECT timestamp - (timestamp % 1000 + 1000) % 1000 AS time_us, round(sum(amount), 8) AS size,
         count(*) AS trade_count, count(*) FILTER (side = 'buy') AS buys
  FROM trades WHERE timestamp IS NOT NULL GROUP BY ALL
),
bars AS (
  SELECT *, sign(2 * buys - trade_count) * size AS flow,
         CASE WHEN size < 1 THEN 1 WHEN size < 5 THEN 2 WHEN size < 10 THEN 3 WHEN size > 10 THEN 4 END AS tier
  FROM sized WHERE tier IS NOT NULL
),
minutes AS (
  SELECT day_us, day_us + 60_000_000 * unnest(range(1440)) AS minute_us
  FROM (SELECT DISTINCT time_us - (time_us % 86_400_000_000 + 86_400_000_000) % 86_400_000_000 AS day_us FROM bars)
),
traded AS (
  SELECT tier, time_us - (time_us % 60_000_000 + 60_000_000) % 60_000_000 AS minute_us, sum(flow) AS flow
  FROM bars GROUP BY ALL
),
flows AS (
  SELECT day_us, minute_us, tier, coalesce(flow, 0) AS flow
  FROM (SELECT *, unnest([1, 2, 3, 4]) AS tier FROM minutes) LEFT JOIN traded USING (tier, minute_us)
),
asked AS (
  SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS lag_minutes
  FROM (SELECT *, unnest([1, 2, 3, 4]) AS follow_tier FROM (SELECT unnest([1, 2, 3, 4]) AS lead_tier))
)
SELECT lead_tier, follow_tier, lag_minutes, count(b.flow) AS pair_count,
       nullif(corr(a.flow, b.flow), CAST('NaN' AS DOUBLE)) AS correlation
FROM asked
LEFT JOIN flows a ON a.tier = lead_tier
LEFT JOIN flows b
  ON b.tier = follow_tier AND b.day_us = a.day_us AND b.minute_us = a.minute_us + lag_minutes * 60_000_000
GROUP BY ALL
