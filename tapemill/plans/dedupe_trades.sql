-- Each trade's first arrival, with the number of its copies.
SELECT *, count(*) OVER (PARTITION BY exchange, symbol, id) AS copies
FROM trades WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY exchange, symbol, id
    ORDER BY local_timestamp NULLS LAST, timestamp NULLS LAST, price NULLS LAST, amount NULLS LAST,
             side NULLS LAST) = 1
UNION ALL
SELECT *, 1 FROM trades WHERE exchange IS NULL OR symbol IS NULL OR id IS NULL
