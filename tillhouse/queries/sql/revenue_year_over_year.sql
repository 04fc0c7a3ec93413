WITH months AS (
    SELECT source_system, year, month(transaction_date)::INT AS month, sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM denormalized_sales
    GROUP BY ALL
), shifted AS (
    SELECT source_system, year + 1 AS year, month, revenue AS prior_revenue FROM months
)
SELECT *,
       (sign(revenue - prior_revenue) * sign(prior_revenue)
        * (abs(revenue - prior_revenue) * 2000000 + abs(prior_revenue) * 100)::HUGEINT
        // nullif((abs(prior_revenue) * 200)::HUGEINT, 0) * 0.01)::DECIMAL(18, 2) AS change_pct
FROM months LEFT JOIN shifted USING (source_system, year, month)
