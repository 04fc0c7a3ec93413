SELECT product_category, count(*) AS txn_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT product_category, product_id,
           ln(unit_price) - avg(ln(unit_price)) OVER product AS x, ln(quantity) - avg(ln(quantity)) OVER product AS y,
           unit_price > min(unit_price) OVER product AS repriced
    FROM denormalized_sales
    WHERE quantity > 0 AND unit_price > 0
    WINDOW product AS (PARTITION BY product_id)
)
GROUP BY ALL
