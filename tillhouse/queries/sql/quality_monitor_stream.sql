SELECT source_system, date_trunc('hour', last_updated_ts) AS hour_start, count(*) AS row_count,
       count(*) FILTER (reason LIKE 'null%') AS null_key_rows, count(*) FILTER (reason LIKE 'unknown%') AS orphan_rows,
       count(*) FILTER (transaction_date IS NULL) AS undated_rows
FROM checked_sales
WHERE feed = 'incremental'
GROUP BY ALL
