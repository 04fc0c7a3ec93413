SELECT *, 'big' AS source_system FROM big_stores
UNION ALL BY NAME
SELECT *, 'small' AS source_system FROM small_stores
