SELECT *
FROM (
    SELECT product_id, product_name,
           array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(category, ' ')], ' ') AS category,
           array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(brand, ' ')], ' ') AS brand,
           round(unit_price, 2)::DECIMAL(18, 2) AS unit_price, unit_of_measure, source_system, export_date
    FROM raw_products
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY product_id, export_date
    ORDER BY source_system, product_name, category, brand, unit_price, unit_of_measure
) = 1
