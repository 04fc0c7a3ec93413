SELECT * EXCLUDE (store_id, store_state)
FROM store_performance
ORDER BY revenue DESC NULLS LAST, store_id, source_system
LIMIT 10
