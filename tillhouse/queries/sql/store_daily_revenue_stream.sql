SELECT store_id, transaction_date, count(*) AS order_count, sum(total_amount)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::BIGINT AS units_sold
FROM best_increments
WHERE transaction_date IS NOT NULL
GROUP BY ALL
