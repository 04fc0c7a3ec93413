SELECT transaction_date, count(*) AS row_count, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM fact_backfill
GROUP BY ALL
