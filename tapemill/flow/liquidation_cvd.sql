-- Forced and voluntary CVD per market and minute.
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
minutes AS (
  SELECT market, time_us - (time_us % 60_000_000 + 60_000_000) % 60_000_000 AS minute_us, sum(size) AS volume,
         sum(if(forced, size, 0)) AS forced_volume, sum(if(forced, direction * size, 0)) AS forced_delta,
         sum(if(forced, 0, direction * size)) AS voluntary_delta
  FROM used GROUP BY ALL
)
SELECT market, minute_us, volume, forced_volume, sum(forced_delta) OVER w AS forced_cvd,
       sum(voluntary_delta) OVER w AS voluntary_cvd
FROM minutes WINDOW w AS (PARTITION BY market ORDER BY minute_us)
