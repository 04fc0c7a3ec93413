WITH marked AS (
    SELECT *,
           feed = 'incremental' AND (SELECT mark FROM shared_mark) IS NOT NULL
               AND NOT coalesce(last_updated_ts > (SELECT mark FROM shared_mark), false) AS behind,
           if(transaction_id IN (SELECT transaction_id FROM merged_increments), 'incremental', 'historical') AS winner
    FROM checked_sales
), ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY transaction_id, feed, reason, behind
               ORDER BY last_updated_ts DESC NULLS LAST, source_system, customer_id, product_id, store_id, quantity,
                        unit_price, total_amount, transaction_ts, payment_mode
           ) AS place
    FROM marked
)
SELECT source_system, feed,
       CASE
           WHEN behind THEN 'behind_mark'
           WHEN reason IS NOT NULL THEN 'invalid'
           WHEN place > 1 OR feed <> winner THEN 'superseded'
           WHEN year(transaction_date) BETWEEN 2022 AND 2026 THEN 'reported'
           ELSE 'off_calendar'
       END AS fate,
       count(*) AS row_count, sum(total_amount)::DECIMAL(28, 2) AS amount
FROM ranked
GROUP BY ALL
