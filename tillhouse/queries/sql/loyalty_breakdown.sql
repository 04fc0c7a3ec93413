SELECT loyalty_segment, source_system, revenue, customers
FROM customer_segment_summary
ORDER BY loyalty_segment NULLS FIRST, source_system
