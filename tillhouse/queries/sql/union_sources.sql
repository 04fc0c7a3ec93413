SELECT *, 'big' AS source_system FROM big_customers
UNION ALL BY NAME
SELECT * RENAME (cust_id AS customer_id), 'small' AS source_system FROM small_customers
