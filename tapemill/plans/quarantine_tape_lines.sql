-- Raw lines that break the declared schema, with the first reason that applies.
WITH split AS (
  SELECT *, string_split(line, ',') AS f FROM tape_lines
  WHERE line NOT IN ('', 'exchange,symbol,timestamp,local_timestamp,id,side,price,amount')
),
typed AS (
  SELECT *,
         if(regexp_full_match(f[3], ' *[+-]?[0-9]+ *'), TRY_CAST(f[3] AS BIGINT), NULL) AS timestamp,
         if(regexp_full_match(f[4], ' *[+-]?[0-9]+ *'), TRY_CAST(f[4] AS BIGINT), NULL) AS local_timestamp,
         if(regexp_full_match(f[7], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(f[7] AS DOUBLE)), TRY_CAST(f[7] AS DOUBLE), NULL) AS price,
         if(regexp_full_match(f[8], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(f[8] AS DOUBLE)), TRY_CAST(f[8] AS DOUBLE), NULL) AS amount
  FROM split
)
SELECT path, line_no, line,
       CASE WHEN len(f) <> 8 THEN 'field_count'
            WHEN timestamp IS NULL THEN 'timestamp'
            WHEN f[4] <> '' AND local_timestamp IS NULL THEN 'local_timestamp'
            WHEN f[7] <> '' AND price IS NULL THEN 'price'
            WHEN f[8] <> '' AND amount IS NULL THEN 'amount' END AS reason
FROM typed WHERE reason IS NOT NULL
