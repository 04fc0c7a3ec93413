WITH seen AS (
    SELECT file_name, bool_or(accepted) AS accepted, count(*) - 1 AS lines FROM delivered_lines GROUP BY ALL
), loaded AS (
    SELECT file_name, count(*) AS good FROM csv_scan_typed GROUP BY ALL
)
SELECT file_name, CASE WHEN accepted THEN 'loaded' WHEN NOT accepted THEN 'bad_header' ELSE 'empty' END AS status,
       coalesce(lines, 0) AS data_lines, coalesce(good, 0) AS loaded_rows,
       if(accepted, data_lines - loaded_rows, 0) AS malformed_lines,
       nullif(min(file_name) OVER (PARTITION BY content), file_name) AS duplicate_of
FROM landing_files LEFT JOIN seen USING (file_name) LEFT JOIN loaded USING (file_name)
