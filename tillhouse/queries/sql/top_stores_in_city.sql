SELECT store_id, store_name, source_system, revenue
FROM store_performance
WHERE store_city = 'Velmapur'
ORDER BY revenue DESC NULLS LAST, store_id, source_system
LIMIT 5
