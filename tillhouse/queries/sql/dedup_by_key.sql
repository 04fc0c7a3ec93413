SELECT * EXCLUDE (export_date)
FROM conform_sales
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY last_updated_ts DESC NULLS LAST, source_system, customer_id, product_id, store_id, quantity, unit_price,
             total_amount, transaction_ts, payment_mode
) = 1
