SELECT payment_mode, count(*) AS txn_count, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM denormalized_sales
GROUP BY ALL
