SELECT *, 'big' AS source_system FROM big_products
UNION ALL BY NAME
SELECT *, 'small' AS source_system FROM small_products
