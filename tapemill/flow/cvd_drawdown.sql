-- The largest fall of CVD from an earlier high, per market and tier.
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
),
running AS (
  SELECT *, sum(flow) OVER (PARTITION BY exchange, symbol, tier ORDER BY time_us) AS cvd
  FROM bars WHERE tier IS NOT NULL
),
highs AS (
  SELECT exchange, symbol, tier, time_us, round(cvd, 6) AS level,
         max(level) OVER (PARTITION BY exchange, symbol, tier ORDER BY time_us) AS high
  FROM running
),
falls AS (
  SELECT *, round(high - level, 6) AS fall, min(time_us) OVER (PARTITION BY exchange, symbol, tier, high) AS high_us
  FROM highs
)
SELECT exchange, symbol, tier, fall AS max_fall, if(fall > 0, high_us, NULL) AS peak_us,
       if(fall > 0, time_us, NULL) AS trough_us
FROM falls QUALIFY row_number() OVER (PARTITION BY exchange, symbol, tier ORDER BY fall DESC, time_us) = 1
