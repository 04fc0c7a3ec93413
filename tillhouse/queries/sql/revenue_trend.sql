SELECT year, month_name, fiscal_year, sum(total_amount)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::BIGINT AS units_sold
FROM denormalized_sales
GROUP BY year, month_name, fiscal_year
ORDER BY min(transaction_date)
