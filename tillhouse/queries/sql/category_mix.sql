SELECT product_category, revenue,
       (sign(revenue) * sign(total)
        * (abs(revenue) * 2000000 + abs(total) * 100)::HUGEINT
        // nullif((abs(total) * 200)::HUGEINT, 0) * 0.01)::DECIMAL(18, 2) AS pct_of_total
FROM (SELECT *, sum(revenue) OVER () AS total FROM revenue_by_category)
ORDER BY revenue DESC NULLS LAST, product_category
