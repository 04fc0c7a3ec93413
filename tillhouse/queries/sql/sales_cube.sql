SELECT grouping(fiscal_year, source_system, product_category, store_type)::INT AS rollup_level,
       fiscal_year, source_system, product_category, store_type, sum(total_amount)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT transaction_id) AS order_count, count(DISTINCT customer_id) AS customers
FROM denormalized_sales
GROUP BY CUBE (fiscal_year, source_system, product_category, store_type)
HAVING count(*) > 0
