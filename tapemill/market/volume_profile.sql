-- Daily volume per band of 100 ticks, with the busiest band marked.
WITH used AS (
  SELECT * FROM trades
  WHERE timestamp IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND amount > 0
),
exact AS (
  SELECT *, CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(24, 12)) * 1_000_000_000_000 AS HUGEINT) AS price_units,
         CAST(CAST(CAST(tick_size AS VARCHAR) AS DECIMAL(24, 12)) * 1_000_000_000_000 AS HUGEINT) AS tick_units
  FROM used JOIN instruments USING (exchange, symbol) WHERE tick_size > 0
),
bands AS (
  SELECT exchange, symbol, DATE '1970-01-01' + CAST(floor(timestamp / 86400e6) AS INTEGER) AS day, tick_size,
         CAST((2 * price_units + tick_units) // (2 * tick_units) // 100 AS BIGINT) AS band,
         sum(if(side = 'buy', amount, 0)) AS buy_volume, sum(if(side = 'buy', 0, amount)) AS other_volume
  FROM exact GROUP BY ALL
)
SELECT * EXCLUDE (tick_size), band * 100 * tick_size AS band_price,
       row_number() OVER (
           PARTITION BY exchange, symbol, day ORDER BY round(buy_volume + other_volume, 6) DESC, band) = 1 AS is_peak
FROM bands
