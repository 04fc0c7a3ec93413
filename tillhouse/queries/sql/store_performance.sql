SELECT *,
       (sign(revenue) * ((abs(revenue) * 200)::HUGEINT + order_count) // (2 * order_count) * 0.01)::DECIMAL(18, 2)
           AS avg_basket_value
FROM (
    SELECT store_id, store_name, store_city, store_state, store_type, source_system,
           sum(total_amount)::DECIMAL(28, 2) AS revenue, count(DISTINCT transaction_id) AS order_count
    FROM denormalized_sales
    GROUP BY ALL
)
