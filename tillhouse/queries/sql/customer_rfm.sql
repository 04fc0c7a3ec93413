SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (max(max(transaction_date)) OVER () - max(transaction_date))::INT AS recency_days,
           count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM denormalized_sales
    GROUP BY customer_id
)
