-- Staged trades whose text time and epoch do not name the same millisecond.
WITH parsed AS (
  SELECT exchange, symbol, id, time,
         if(regexp_full_match(timestamp, ' *[+-]?[0-9]+ *'), TRY_CAST(timestamp AS BIGINT), NULL) AS micros,
         if(regexp_full_match(time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'),
            epoch_us(TRY_CAST(time[:19] AS TIMESTAMP))
            + CAST(round(TRY_CAST('0' || time[20:] AS DECIMAL(18, 12)) * 1000) AS BIGINT) % 1000 * 1000,
            NULL) AS text_us
  FROM text_trades
)
SELECT exchange, symbol, id, time, micros - (micros % 1000 + 1000) % 1000 AS epoch_us, text_us,
       TRY_CAST(CAST(text_us AS HUGEINT) - epoch_us AS BIGINT) AS diff_us
FROM parsed WHERE epoch_us IS NULL OR text_us IS NULL OR epoch_us <> text_us
