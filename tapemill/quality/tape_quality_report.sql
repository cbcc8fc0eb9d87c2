-- Faults per exchange and day.
SELECT exchange, DATE '1970-01-01' + CAST(floor(timestamp / 86400e6) AS INTEGER) AS day, count(*) AS row_count,
       count(*) FILTER (coalesce(price, 0) <= 0) AS bad_price,
       count(*) FILTER (coalesce(amount, 0) <= 0) AS bad_amount,
       count(*) FILTER (side IS NULL OR side NOT IN ('buy', 'sell')) AS odd_side,
       count(*) FILTER (symbol IS NULL OR id IS NULL) AS no_key,
       count(*) FILTER (CAST(local_timestamp AS HUGEINT) - timestamp > 10_000_000) AS late_count,
       count(*) FILTER (local_timestamp < timestamp) AS early_count,
       row_count - no_key - count(DISTINCT (symbol, id)) FILTER (symbol IS NOT NULL AND id IS NOT NULL)
         AS repeat_count
FROM trades GROUP BY 1, 2
