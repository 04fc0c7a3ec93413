WITH every_row AS (
    SELECT *, 'customers' AS feed FROM union_sources
    UNION ALL BY NAME SELECT * EXCLUDE (unit_price), 'products' AS feed FROM raw_products
    UNION ALL BY NAME SELECT *, 'stores' AS feed FROM raw_stores
    UNION ALL BY NAME SELECT * REPLACE ('sales_' || feed AS feed) FROM raw_sales
), cells AS (
    SELECT feed, source_system, export_date, column_name, value
    FROM every_row
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            transaction_id, customer_id, product_id, store_id, product_name, category, store_name, city
        )
    )
), known AS (
    SELECT 'customer_id' AS column_name, customer_id AS value, true AS is_known FROM dim_customer
    UNION ALL SELECT 'product_id', product_id, true FROM dim_product
    UNION ALL SELECT 'store_id', store_id, true FROM dim_store
)
SELECT cells.*, is_known IS NULL AS is_orphan
FROM cells
JOIN required_columns USING (feed, column_name)
LEFT JOIN known USING (column_name, value)
