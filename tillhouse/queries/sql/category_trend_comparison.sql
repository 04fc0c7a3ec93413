SELECT month(transaction_date)::INT AS month, month_name,
       (sum(total_amount) FILTER (product_category = 'Beverages'))::DECIMAL(28, 2) AS beverages_revenue,
       (sum(total_amount) FILTER (product_category = 'Snacks'))::DECIMAL(28, 2) AS snacks_revenue
FROM denormalized_sales
WHERE year = 2024 AND product_category IN ('Beverages', 'Snacks')
GROUP BY ALL
ORDER BY month
