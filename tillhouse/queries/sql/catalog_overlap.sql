SELECT *,
       (sign(small_price - big_price) * sign(big_price)
        * (abs(small_price - big_price) * 2000000 + abs(big_price) * 100)::HUGEINT
        // nullif((abs(big_price) * 200)::HUGEINT, 0) * 0.01)::DECIMAL(18, 2) AS price_gap_pct
FROM (
    SELECT regexp_replace(trim(lower(product_name), ' '), ' +', ' ', 'g') AS name_key,
           count(*) FILTER (source_system = 'big') AS big_products,
           count(*) FILTER (source_system = 'small') AS small_products,
           min(unit_price) FILTER (source_system = 'big') AS big_price,
           min(unit_price) FILTER (source_system = 'small') AS small_price
    FROM dim_product
    GROUP BY ALL
)
WHERE name_key <> '' AND big_products > 0 AND small_products > 0
