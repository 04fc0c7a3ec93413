SELECT revenue AS total_revenue, orders AS total_orders,
       (sign(revenue) * ((abs(revenue) * 200)::HUGEINT + orders) // (2 * orders) * 0.01)::DECIMAL(18, 2)
           AS avg_order_value,
       total_customers
FROM (
    SELECT sum(total_amount)::DECIMAL(28, 2) AS revenue, count(DISTINCT transaction_id) AS orders,
           count(DISTINCT customer_id) AS total_customers
    FROM denormalized_sales
)
