SELECT source_system, orders AS total_orders, total_customers, revenue AS total_revenue,
       (sign(revenue) * ((abs(revenue) * 200)::HUGEINT + orders) // (2 * orders) * 0.01)::DECIMAL(18, 2)
           AS avg_order_value
FROM (
    SELECT source_system, count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS total_customers,
           sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM denormalized_sales
    GROUP BY ALL
)
