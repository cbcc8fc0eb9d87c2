-- Each daily file's trades of other days and venues, and the days missing before it.
WITH split AS (
  SELECT path, string_split(line, ',') AS f,
         nullif(regexp_extract(path, '([^/]+)_trades_(\d{4}-\d\d-\d\d)_[^/]*$', 1), '') AS exchange,
         TRY_CAST(regexp_extract(path, '([^/]+)_trades_(\d{4}-\d\d-\d\d)_[^/]*$', 2) AS DATE) AS day
  FROM tape_lines
),
timed AS (
  SELECT *, if(len(f) = 8 AND regexp_full_match(f[3], ' *[+-]?[0-9]+ *'), TRY_CAST(f[3] AS BIGINT), NULL) AS timestamp
  FROM split
),
files AS (
  SELECT path, exchange, day, count(*) AS line_count, count(timestamp) AS trade_count,
         count(timestamp) FILTER (floor(timestamp / 86400e6) <> day - DATE '1970-01-01') AS other_day_trades,
         count(timestamp) FILTER (nullif(f[1], '') <> exchange) AS other_venue_trades
  FROM timed GROUP BY ALL
)
SELECT *, CAST(greatest(day - lag(day) OVER w - 1, 0) AS INTEGER) AS days_missing_before
FROM files WINDOW w AS (PARTITION BY regexp_replace(path, '\d{4}-\d\d-\d\d', '', 'g') ORDER BY day NULLS FIRST, path)
