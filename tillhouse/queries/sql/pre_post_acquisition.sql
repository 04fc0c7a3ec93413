SELECT source_system, product_category, revenue_before, revenue_after,
       (sign(revenue_after - revenue_before) * sign(revenue_before)
        * (abs(revenue_after - revenue_before) * 2000000 + abs(revenue_before) * 100)::HUGEINT
        // nullif((abs(revenue_before) * 200)::HUGEINT, 0) * 0.01)::DECIMAL(18, 2) AS change_pct,
       customers_before, customers_after, customers_before + customers_after - customers AS customers_kept
FROM (
    SELECT source_system, product_category,
           coalesce(sum(total_amount) FILTER (days < 0), 0)::DECIMAL(28, 2) AS revenue_before,
           coalesce(sum(total_amount) FILTER (days >= 0), 0)::DECIMAL(28, 2) AS revenue_after,
           count(DISTINCT customer_id) FILTER (days < 0) AS customers_before,
           count(DISTINCT customer_id) FILTER (days >= 0) AS customers_after,
           count(DISTINCT customer_id) AS customers
    FROM (SELECT *, transaction_date - DATE '2024-07-01' AS days FROM denormalized_sales)
    WHERE days BETWEEN -90 AND 89
    GROUP BY ALL
)
