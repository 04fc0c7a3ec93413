SELECT year, month_name, source_system, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM denormalized_sales
GROUP BY year, month_name, source_system
ORDER BY year, min(month(transaction_date)), source_system
