SELECT year, month_name, fiscal_year, source_system, product_category, sum(total_amount)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::BIGINT AS units_sold, count(DISTINCT transaction_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM denormalized_sales
GROUP BY ALL
