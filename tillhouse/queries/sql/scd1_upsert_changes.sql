SELECT customer_id, export_date,
       CASE WHEN is_first THEN 'insert' WHEN changed <> '' THEN 'update' ELSE 'unchanged' END AS action,
       CASE WHEN NOT is_first THEN nullif(changed, '') END AS changed_columns
FROM (
    SELECT customer_id, export_date, row_number() OVER history = 1 AS is_first,
           concat_ws(
               ',',
               CASE WHEN first_name IS DISTINCT FROM lag(first_name) OVER history THEN 'first_name' END,
               CASE WHEN last_name IS DISTINCT FROM lag(last_name) OVER history THEN 'last_name' END,
               CASE WHEN city IS DISTINCT FROM lag(city) OVER history THEN 'city' END,
               CASE WHEN state IS DISTINCT FROM lag(state) OVER history THEN 'state' END,
               CASE WHEN signup_date IS DISTINCT FROM lag(signup_date) OVER history THEN 'signup_date' END,
               CASE WHEN loyalty_segment IS DISTINCT FROM lag(loyalty_segment) OVER history THEN 'loyalty_segment' END,
               CASE WHEN source_system IS DISTINCT FROM lag(source_system) OVER history THEN 'source_system' END
           ) AS changed
    FROM customer_per_export
    WINDOW history AS (PARTITION BY customer_id ORDER BY export_date)
)
