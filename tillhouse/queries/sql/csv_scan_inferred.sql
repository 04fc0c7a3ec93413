WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(header) AS column_name,
           unnest(fields) AS field, number
    FROM delivered_lines
    WHERE len(fields) = len(header)
), typed AS (
    SELECT *, if(number > 1, nullif(field, ''), NULL) AS value,
           coalesce(strftime(TRY_CAST(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '') = value AND value >= '0001'
               AS is_time
    FROM cells
)
SELECT file_name, position, column_name,
       CASE
           WHEN bool_and(regexp_full_match(value, '-?\d+')) THEN 'integer'
           WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'number'
           WHEN bool_and(is_time) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(value) AS value_count
FROM typed
GROUP BY ALL
