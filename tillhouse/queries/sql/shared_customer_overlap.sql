SELECT shops_at, count(DISTINCT person_id) AS people, count(DISTINCT customer_id) AS accounts,
       count(*) AS order_count, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT person_id, customer_id, total_amount,
           if(count(DISTINCT source_system) OVER (PARTITION BY person_id) = 1, source_system, 'both') AS shops_at
    FROM denormalized_sales JOIN customer_identity_clusters USING (customer_id)
)
GROUP BY ALL
