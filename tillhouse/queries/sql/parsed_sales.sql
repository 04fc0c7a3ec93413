SELECT *, transaction_ts::DATE AS transaction_date
FROM (
    SELECT transaction_id, customer_id, product_id, store_id, quantity, unit_price, total_amount,
           CASE WHEN strftime(TRY_CAST(transaction_ts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = transaction_ts
                AND transaction_ts >= '0001' THEN TRY_CAST(transaction_ts AS TIMESTAMP) END AS transaction_ts,
           payment_mode,
           CASE WHEN strftime(TRY_CAST(last_updated_ts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = last_updated_ts
                AND last_updated_ts >= '0001' THEN TRY_CAST(last_updated_ts AS TIMESTAMP) END AS last_updated_ts,
           source_system, export_date, feed
    FROM raw_sales
)
