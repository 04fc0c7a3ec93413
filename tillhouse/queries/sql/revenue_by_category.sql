SELECT product_category, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM denormalized_sales
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, product_category
