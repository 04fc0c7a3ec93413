SELECT transaction_id, o.transaction_ts AS old_transaction_ts, n.transaction_ts AS new_transaction_ts,
       o.store_id AS old_store_id, n.store_id AS new_store_id,
       o.total_amount AS old_total_amount, n.total_amount AS new_total_amount
FROM fact_backfill AS o
JOIN fact_incremental AS n USING (transaction_id)
WHERE o.transaction_ts IS DISTINCT FROM n.transaction_ts
  AND (o.customer_id <> n.customer_id OR o.product_id <> n.product_id OR o.store_id <> n.store_id)
