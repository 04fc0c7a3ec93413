SELECT product_id, product_name, product_category, product_brand AS brand,
       sum(total_amount)::DECIMAL(28, 2) AS revenue, sum(quantity)::BIGINT AS units_sold
FROM denormalized_sales
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT 10
