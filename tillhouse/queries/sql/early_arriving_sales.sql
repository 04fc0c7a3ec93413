WITH c AS (
    SELECT customer_id, min(export_date) AS since FROM union_sources GROUP BY ALL
), p AS (
    SELECT product_id, min(export_date) AS since FROM raw_products WHERE product_name || category IS NOT NULL GROUP BY ALL
), s AS (
    SELECT store_id, min(export_date) AS since FROM raw_stores WHERE store_name || city IS NOT NULL GROUP BY ALL
)
SELECT transaction_id, source_system, customer_id, product_id, store_id, export_date,
       greatest(c.since, p.since, s.since) AS loadable_on, (loadable_on - export_date)::INT AS days_waiting
FROM checked_sales JOIN c USING (customer_id) JOIN p USING (product_id) JOIN s USING (store_id)
WHERE reason IS NULL AND loadable_on > export_date
