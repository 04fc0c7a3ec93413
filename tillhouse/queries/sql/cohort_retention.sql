WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY source_system, cohort_month) AS cohort_size
    FROM (
        SELECT source_system, customer_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month
        FROM denormalized_sales
        GROUP BY ALL
    )
)
SELECT source_system, cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM denormalized_sales JOIN cohorts USING (source_system, customer_id)
GROUP BY ALL
