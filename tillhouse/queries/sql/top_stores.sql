SELECT store_name, revenue
FROM store_performance
ORDER BY revenue DESC NULLS LAST, store_id, source_system
LIMIT 5
