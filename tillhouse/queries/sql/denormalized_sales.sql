SELECT transaction_id, transaction_ts, transaction_date, year(transaction_date)::INT AS year,
       quarter(transaction_date)::INT AS quarter, monthname(transaction_date) AS month_name,
       dayname(transaction_date) AS day_name, isodow(transaction_date) >= 6 AS is_weekend,
       year(transaction_date - INTERVAL 3 MONTH)::INT AS fiscal_year,
       customer_id, c.full_name AS customer_name, c.city AS customer_city, c.state AS customer_state, loyalty_segment,
       product_id, product_name, p.category AS product_category, p.brand AS product_brand, unit_of_measure,
       store_id, store_name, s.city AS store_city, s.state AS store_state, store_type,
       quantity, f.unit_price, total_amount, payment_mode, f.source_system
FROM fact_incremental AS f
JOIN dim_customer AS c USING (customer_id)
JOIN dim_product AS p USING (product_id)
JOIN dim_store AS s USING (store_id)
WHERE year(transaction_date) BETWEEN 2022 AND 2026
