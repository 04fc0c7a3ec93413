WITH lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, transaction_ts) AS visit, product_id
    FROM denormalized_sales
    WHERE quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS visits FROM lines
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS visits_both,
       a.visits AS visits_a, b.visits AS visits_b,
       count(*)::DOUBLE * (SELECT max(visit) FROM lines) / (a.visits::DOUBLE * b.visits) AS lift
FROM counted AS a
JOIN counted AS b ON a.visit = b.visit AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.visits, b.visits
HAVING count(*) >= 3
