SELECT fiscal_year, product_category, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM denormalized_sales
WHERE fiscal_year = (SELECT max(fiscal_year) FROM denormalized_sales)
GROUP BY ALL
