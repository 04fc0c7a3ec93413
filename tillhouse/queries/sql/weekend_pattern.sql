SELECT is_weekend,
       (sign(revenue) * ((abs(revenue) * 200)::HUGEINT + priced) // (2 * priced) * 0.01)::DECIMAL(18, 2)
           AS avg_txn_value,
       txn_count
FROM (
    SELECT is_weekend, sum(total_amount) AS revenue, count(total_amount) AS priced, count(*) AS txn_count
    FROM denormalized_sales
    GROUP BY ALL
)
