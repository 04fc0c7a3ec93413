SELECT source_system || '_' || feed AS table_name, column_name,
       count(is_orphan) - count(value) AS null_count, null_count = 0 AS passed
FROM (SELECT *, unnest(['big', 'small']) AS source_system FROM required_columns)
LEFT JOIN required_values USING (feed, column_name, source_system)
GROUP BY table_name, column_name
