WITH counts AS (
    SELECT feed, export_date, column_name, column_name = id_column AS is_id, count(is_orphan) AS row_count,
           count(value) AS filled, count(DISTINCT [value]) FILTER (is_orphan IS NOT NULL) AS different,
           count(DISTINCT [value]) FILTER (is_orphan) AS orphans
    FROM required_columns
    LEFT JOIN required_values USING (feed, column_name)
    GROUP BY feed, export_date, column_name, id_column
    HAVING row_count > 0 OR feed = 'sales_historical'
), lines AS (
    SELECT feed, export_date, 'not_null' AS rule, column_name, row_count - filled AS violations FROM counts
    UNION ALL
    SELECT feed, export_date, 'unique', column_name, row_count - different
    FROM counts WHERE is_id AND feed <> 'sales_incremental'
    UNION ALL
    SELECT feed, export_date, 'references', column_name, orphans FROM counts WHERE NOT is_id AND feed LIKE 'sales%'
    UNION ALL
    SELECT feed, export_date, 'min_rows', '*', greatest(50000 - row_count, 0)
    FROM counts WHERE is_id AND feed = 'sales_historical'
)
SELECT *, violations = 0 AS passed, max(violations) OVER (PARTITION BY feed, export_date) > 0 AS blocked FROM lines
