SELECT *,
       (sign(revenue) * ((abs(revenue) * 200)::HUGEINT + customers) // (2 * customers) * 0.01)::DECIMAL(18, 2)
           AS revenue_per_customer
FROM (
    SELECT loyalty_segment, source_system, count(DISTINCT customer_id) AS customers,
           sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM denormalized_sales
    GROUP BY ALL
)
