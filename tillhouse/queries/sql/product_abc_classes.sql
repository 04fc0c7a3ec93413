SELECT product_id, product_category, revenue, row_number() OVER ranking AS category_rank,
       (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
       CASE
           WHEN sum(revenue) OVER ranking - revenue < 0.80 * sum(revenue) OVER category THEN 'A'
           WHEN sum(revenue) OVER ranking - revenue < 0.95 * sum(revenue) OVER category THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM (
    SELECT product_id, product_category, sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM denormalized_sales
    GROUP BY ALL
)
WHERE revenue > 0
WINDOW category AS (PARTITION BY product_category),
       ranking AS (PARTITION BY product_category ORDER BY revenue DESC, product_id)
