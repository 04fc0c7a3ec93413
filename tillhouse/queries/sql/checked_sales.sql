SELECT *,
       CASE
           WHEN transaction_id IS NULL THEN 'null_transaction_id'
           WHEN customer_id IS NULL THEN 'null_customer_id'
           WHEN product_id IS NULL THEN 'null_product_id'
           WHEN store_id IS NULL THEN 'null_store_id'
           WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer_id'
           WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product_id'
           WHEN store_id NOT IN (SELECT store_id FROM dim_store) THEN 'unknown_store_id'
       END AS reason
FROM parsed_sales
