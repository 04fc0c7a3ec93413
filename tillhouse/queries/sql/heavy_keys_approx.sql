SELECT column_name AS key_column, value AS key_value, count(*) AS row_estimate
FROM raw_sales UNPIVOT (value FOR column_name IN (customer_id, product_id, store_id))
GROUP BY column_name, value
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_sales)
