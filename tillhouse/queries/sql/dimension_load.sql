SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_customer_quarantine', count(*) FROM union_sources WHERE customer_id IS NULL
UNION ALL SELECT 'dim_product_quarantine', count(*) FROM raw_products WHERE product_id || product_name || category IS NULL
UNION ALL SELECT 'dim_store_quarantine', count(*) FROM raw_stores WHERE store_id || store_name || city IS NULL
UNION ALL SELECT 'dim_date', count(*) FROM range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
