-- The narrowest type that holds each column of each daily file.
WITH split AS (
  SELECT *, string_split(line, ',') AS f FROM tape_lines
  WHERE line NOT IN ('', 'exchange,symbol,timestamp,local_timestamp,id,side,price,amount')
),
columns AS (
  SELECT path, unnest(string_split('exchange,symbol,timestamp,local_timestamp,id,side,price,amount', ',')) AS column_name,
         unnest(range(1, 9)) AS place
  FROM (SELECT DISTINCT path FROM tape_lines)
),
fields AS (
  SELECT path, unnest(f) AS text, unnest(range(1, 9)) AS place FROM split WHERE len(f) = 8
),
judged AS (
  SELECT *, if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), TRY_CAST(text AS BIGINT), NULL) IS NOT NULL AS is_integer,
         regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') OR text = 'NaN' AS is_double
  FROM fields
)
SELECT path, column_name,
       CASE WHEN bool_and(is_integer) FILTER (text <> '') THEN 'bigint'
            WHEN bool_and(is_double) FILTER (text <> '') THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) FILTER (text <> '') AS value_count, count(*) FILTER (text = '') AS empty_count
FROM columns LEFT JOIN judged USING (path, place) GROUP BY ALL
