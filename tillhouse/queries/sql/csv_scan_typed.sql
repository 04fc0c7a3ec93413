SELECT file_name, source_system, nullif(fields[1], '') AS transaction_id, nullif(fields[2], '') AS customer_id,
       nullif(fields[3], '') AS product_id, nullif(fields[4], '') AS store_id,
       CASE WHEN regexp_full_match(fields[5], '-?\d+') THEN TRY_CAST(fields[5] AS INT) END AS quantity,
       CASE WHEN regexp_full_match(fields[6], '-?\d+(\.\d+)?') THEN TRY_CAST(fields[6] AS DECIMAL(18, 2)) END AS unit_price,
       CASE WHEN regexp_full_match(fields[7], '-?\d+(\.\d+)?') THEN TRY_CAST(fields[7] AS DECIMAL(18, 2)) END AS total_amount,
       CASE WHEN strftime(TRY_CAST(fields[8] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[8]
            AND fields[8] >= '0001' THEN TRY_CAST(fields[8] AS TIMESTAMP) END AS transaction_ts,
       nullif(fields[9], '') AS payment_mode,
       CASE WHEN strftime(TRY_CAST(fields[10] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[10]
            AND fields[10] >= '0001' THEN TRY_CAST(fields[10] AS TIMESTAMP) END AS last_updated_ts
FROM delivered_lines
WHERE accepted AND number > 1 AND len(fields) = 10
  AND (fields[5] = '' OR quantity IS NOT NULL)
  AND (fields[6] = '' OR unit_price IS NOT NULL)
  AND (fields[7] = '' OR total_amount IS NOT NULL)
  AND (fields[8] = '' OR transaction_ts IS NOT NULL)
  AND (fields[10] = '' OR last_updated_ts IS NOT NULL)
