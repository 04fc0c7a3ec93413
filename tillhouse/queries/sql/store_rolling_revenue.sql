WITH days AS (
    SELECT store_id,
           unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
               AS transaction_date
    FROM denormalized_sales
    GROUP BY store_id
), daily AS (
    SELECT store_id, transaction_date AS sale_date, count(transaction_id) AS order_count,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM days LEFT JOIN denormalized_sales USING (store_id, transaction_date)
    GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 6 PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 27 PRECEDING))::DECIMAL(28, 2) AS revenue_28d
FROM daily
