-- The older tape layout as typed trades.
WITH parsed AS (
  SELECT id, market, if(side = 'buy', 1, 0) AS side,
         if(regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'),
            epoch_us(TRY_CAST(time AS TIMESTAMPTZ)), NULL) AS micros,
         if(regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(price AS DOUBLE)), TRY_CAST(price AS DOUBLE), NULL) AS price,
         if(regexp_full_match(size, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(size AS DOUBLE)), TRY_CAST(size AS DOUBLE), NULL) AS size,
         CASE WHEN lower(trim(liquidation)) IN ('true', 't', 'yes', 'y', '1') THEN true
              WHEN lower(trim(liquidation)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS liquidation
  FROM history_trades
)
SELECT id, market, micros - (micros % 1000 + 1000) % 1000 AS time_us, side, price, size,
       price * size AS size_usd, liquidation
FROM parsed
