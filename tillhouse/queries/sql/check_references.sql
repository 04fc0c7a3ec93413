SELECT source_system || '_' || feed AS table_name, column_name AS key_column,
       count(DISTINCT [value]) FILTER (is_orphan) AS orphan_keys, count(*) FILTER (is_orphan) AS orphan_rows,
       orphan_rows = 0 AS passed
FROM (SELECT *, unnest(['big', 'small']) AS source_system FROM required_columns)
LEFT JOIN required_values USING (feed, column_name, source_system)
WHERE feed LIKE 'sales%' AND column_name <> id_column
GROUP BY table_name, key_column
