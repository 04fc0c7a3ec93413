SELECT *, 'big' AS source_system, 'historical' AS feed FROM big_sales_historical
UNION ALL BY NAME
SELECT *, 'big' AS source_system, 'incremental' AS feed FROM big_sales_incremental
UNION ALL BY NAME
SELECT * RENAME (cust_id AS customer_id), 'small' AS source_system, 'historical' AS feed FROM small_sales_historical
UNION ALL BY NAME
SELECT * RENAME (cust_id AS customer_id), 'small' AS source_system, 'incremental' AS feed FROM small_sales_incremental
