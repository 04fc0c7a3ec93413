WITH split AS (
    SELECT *,
           CASE WHEN length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 0 THEN [
               if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1)
           ] END AS fields
    FROM (
        SELECT file_name, source_system, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line_text
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM landing_files)
    )
    WHERE line_text <> ''
), headed AS (
    SELECT *, [if(name = 'cust_id', 'customer_id', name) FOR name IN own_header] AS header
    FROM (
        SELECT *, first(fields) OVER file AS own_header
        FROM split
        WINDOW file AS (PARTITION BY file_name ORDER BY line_number)
        QUALIFY row_number() OVER file > 1
    )
), picked AS (
    SELECT *, [nullif(fields[list_position(header, name)], '') FOR name IN agreed] AS texts,
           list_sort([name FOR name IN header IF name IN agreed]) IS DISTINCT FROM list_sort(agreed) AS refused
    FROM headed, (
        SELECT ['transaction_id', 'customer_id', 'product_id', 'store_id', 'quantity', 'unit_price', 'total_amount',
                'transaction_ts', 'payment_mode', 'last_updated_ts'] AS agreed
    )
), typed AS (
    SELECT *, texts[1] AS id,
           CASE WHEN regexp_full_match(texts[5], '-?\d+') THEN TRY_CAST(texts[5] AS INT) END AS units,
           CASE WHEN regexp_full_match(texts[6], '-?\d+(\.\d+)?') THEN TRY_CAST(texts[6] AS DECIMAL(18, 2)) END AS price,
           CASE WHEN regexp_full_match(texts[7], '-?\d+(\.\d+)?') THEN TRY_CAST(texts[7] AS DECIMAL(18, 2)) END AS amount,
           CASE WHEN strftime(TRY_CAST(texts[8] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = texts[8]
                AND texts[8] >= '0001' THEN TRY_CAST(texts[8] AS TIMESTAMP) END AS sold,
           CASE WHEN strftime(TRY_CAST(texts[10] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = texts[10]
                AND texts[10] >= '0001' THEN TRY_CAST(texts[10] AS TIMESTAMP) END AS updated
    FROM picked
), checked AS (
    SELECT *,
           CASE
               WHEN refused THEN 'refused'
               WHEN len(fields) IS DISTINCT FROM len(header)
                   OR [units IS NULL, price IS NULL, amount IS NULL, sold IS NULL, updated IS NULL]
                      <> [texts[place] IS NULL FOR place IN [5, 6, 7, 8, 10]] THEN 'malformed'
               WHEN mark IS NOT NULL AND (updated > mark) IS NOT TRUE THEN 'behind_mark'
               WHEN (id IS NOT NULL AND texts[2] IN (SELECT customer_id FROM dim_customer)
                     AND texts[3] IN (SELECT product_id FROM dim_product)
                     AND texts[4] IN (SELECT store_id FROM dim_store)) IS NOT TRUE THEN 'invalid'
           END AS left_out
    FROM typed, (SELECT max(last_updated_ts) AS mark FROM fact_incremental)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY left_out, id
        ORDER BY updated DESC NULLS LAST, source_system, texts[2], texts[3], texts[4], units, price, amount, sold,
                 texts[9], file_name, line_number
    ) = 1 AS is_best
    FROM checked
)
SELECT file_name, line_number, line_text, outcome, if(outcome IN ('inserted', 'updated'), id, NULL) AS transaction_id,
       if(outcome IN ('inserted', 'updated'), amount, NULL) AS total_amount
FROM (
    SELECT ranked.*,
           CASE
               WHEN left_out IS NOT NULL THEN left_out
               WHEN is_best AND stored.transaction_id IS NULL THEN 'inserted'
               WHEN is_best AND updated > stored.last_updated_ts THEN 'updated'
               ELSE 'superseded'
           END AS outcome
    FROM ranked LEFT JOIN fact_incremental AS stored ON stored.transaction_id = id
)
