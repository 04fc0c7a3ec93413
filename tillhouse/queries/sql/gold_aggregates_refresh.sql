SELECT 'monthly_revenue_by_category' AS table_name, count(*) AS row_count, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM monthly_revenue_by_category
UNION ALL SELECT 'store_performance', count(*), sum(revenue)::DECIMAL(28, 2) FROM store_performance
UNION ALL SELECT 'customer_segment_summary', count(*), sum(revenue)::DECIMAL(28, 2) FROM customer_segment_summary
