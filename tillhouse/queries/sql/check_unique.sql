SELECT source_system || '_' || feed AS table_name, count(is_orphan) AS row_count,
       count(DISTINCT (export_date, value)) FILTER (is_orphan IS NOT NULL) AS distinct_keys,
       row_count = distinct_keys AS passed
FROM (SELECT *, unnest(['big', 'small']) AS source_system FROM required_columns)
LEFT JOIN required_values USING (feed, column_name, source_system)
WHERE column_name = id_column
GROUP BY table_name
