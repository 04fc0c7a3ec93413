SELECT file_name, source_system, count(*) AS row_count, sum(total_amount)::DECIMAL(28, 2) AS amount,
       max(last_updated_ts) AS latest
FROM csv_scan_typed
GROUP BY ALL
