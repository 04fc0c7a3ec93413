SELECT product_category, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM denormalized_sales
WHERE quarter = 4 AND source_system = 'small' AND store_city = 'Velmapur'
GROUP BY ALL
