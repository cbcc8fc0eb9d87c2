-- Runs of at least three forced trades in one direction, with all volume in their span.
WITH parsed AS (
  SELECT market, if(side = 'buy', 1, -1) AS direction,
         if(regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'),
            epoch_us(TRY_CAST(time AS TIMESTAMPTZ)), NULL) AS time_us,
         if(regexp_full_match(size, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(size AS DOUBLE)), TRY_CAST(size AS DOUBLE), NULL) AS size,
         coalesce(lower(trim(liquidation)) IN ('true', 't', 'yes', 'y', '1'), false) AS forced
  FROM (SELECT DISTINCT * FROM history_trades)
),
used AS (
  SELECT * FROM parsed WHERE market IS NOT NULL AND time_us IS NOT NULL AND size > 0
),
marked AS (
  SELECT *, time_us - lag(time_us) OVER (PARTITION BY market, direction ORDER BY time_us) > 10_000_000 AS breaks
  FROM used WHERE forced
),
numbered AS (
  SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY market, direction ORDER BY time_us) AS run FROM marked
),
runs AS (
  SELECT market, direction, min(time_us) AS start_us, max(time_us) AS end_us, count(*) AS trade_count,
         sum(size) AS forced_volume
  FROM numbered GROUP BY market, direction, run HAVING count(*) >= 3
)
SELECT r.*, sum(size) AS market_volume
FROM runs r JOIN used u ON u.market = r.market AND time_us BETWEEN start_us AND end_us GROUP BY ALL
