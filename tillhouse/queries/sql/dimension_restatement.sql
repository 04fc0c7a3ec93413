WITH old_customers AS (
    SELECT * FROM customer_per_export
    WHERE export_date <= DATE '2024-12-31'
    QUALIFY export_date = max(export_date) OVER (PARTITION BY customer_id)
), old_products AS (
    SELECT * FROM product_per_export
    WHERE export_date <= DATE '2024-12-31'
    QUALIFY export_date = max(export_date) OVER (PARTITION BY product_id)
), old_stores AS (
    SELECT * FROM store_per_export
    WHERE export_date <= DATE '2024-12-31'
    QUALIFY export_date = max(export_date) OVER (PARTITION BY store_id)
), compared(attribute, id, old_value, new_value, amount) AS (
    SELECT 'loyalty_segment', customer_id, earlier.loyalty_segment, sale.loyalty_segment, total_amount
    FROM denormalized_sales AS sale JOIN old_customers AS earlier USING (customer_id)
    UNION ALL
    SELECT 'product_category', product_id, category, product_category, total_amount
    FROM denormalized_sales JOIN old_products USING (product_id)
    UNION ALL
    SELECT 'store_city', store_id, city, store_city, total_amount
    FROM denormalized_sales JOIN old_stores USING (store_id)
    UNION ALL
    SELECT 'store_type', store_id, earlier.store_type, sale.store_type, total_amount
    FROM denormalized_sales AS sale JOIN old_stores AS earlier USING (store_id)
)
SELECT attribute, old_value, new_value, count(DISTINCT id) AS record_count, count(*) AS order_count,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM compared
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
