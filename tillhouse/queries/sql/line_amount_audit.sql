SELECT transaction_id, source_system, store_id, total_amount,
       (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS expected_amount,
       (total_amount - expected_amount)::DECIMAL(28, 2) AS difference,
       CASE WHEN difference < 0 THEN 'under' WHEN difference > 0 THEN 'over' ELSE 'incomplete' END AS finding
FROM fact_incremental
WHERE difference IS DISTINCT FROM 0
