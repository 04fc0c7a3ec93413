WITH numbered AS (
    SELECT file_name, source_system, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT *, [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines FROM landing_files)
), split AS (
    SELECT *,
           CASE WHEN length(regexp_replace(line, '[^"]', '', 'g')) % 2 = 0 THEN [
               if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)
           ] END AS fields
    FROM numbered
)
SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY number) AS header,
       header IS NOT DISTINCT FROM [
           'transaction_id', 'customer_id', 'product_id', 'store_id', 'quantity', 'unit_price', 'total_amount',
           'transaction_ts', 'payment_mode', 'last_updated_ts'
       ] AS accepted
FROM split
