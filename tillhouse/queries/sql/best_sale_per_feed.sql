SELECT * EXCLUDE (export_date, reason)
FROM checked_sales
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, feed
    ORDER BY last_updated_ts DESC NULLS LAST, source_system, customer_id, product_id, store_id, quantity, unit_price,
             total_amount, transaction_ts, payment_mode
) = 1
