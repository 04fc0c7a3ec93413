WITH batch AS (
    SELECT sales.* EXCLUDE (export_date, feed, reason)
    FROM checked_sales AS sales
    LEFT JOIN high_water_mark USING (source_system)
    WHERE feed = 'incremental' AND reason IS NULL AND (mark IS NULL OR last_updated_ts > mark)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY last_updated_ts DESC NULLS LAST, source_system, customer_id, product_id, store_id, quantity,
                 unit_price, total_amount, transaction_ts, payment_mode
    ) = 1
), taken AS (
    SELECT batch.*
    FROM batch
    LEFT JOIN fact_backfill AS stored ON stored.transaction_id = batch.transaction_id
    WHERE stored.transaction_id IS NULL OR batch.last_updated_ts > stored.last_updated_ts
)
SELECT * FROM taken
UNION ALL
SELECT * FROM fact_backfill ANTI JOIN taken USING (transaction_id)
