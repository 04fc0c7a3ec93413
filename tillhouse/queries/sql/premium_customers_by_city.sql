SELECT customer_city, count(DISTINCT customer_id) AS customers
FROM denormalized_sales
WHERE loyalty_segment IN ('Gold', 'Platinum')
GROUP BY ALL
