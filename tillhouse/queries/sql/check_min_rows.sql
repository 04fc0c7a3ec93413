SELECT scope, row_count, 50000::BIGINT AS min_rows, row_count >= 50000 AS passed
FROM (
    SELECT 'big' AS scope, count(DISTINCT [transaction_id]) AS row_count FROM big_sales_historical
    UNION ALL SELECT 'small', count(DISTINCT [transaction_id]) FROM small_sales_historical
    UNION ALL SELECT 'both', count(DISTINCT [transaction_id]) FROM raw_sales WHERE feed = 'historical'
)
