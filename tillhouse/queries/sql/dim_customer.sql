SELECT * EXCLUDE (export_date)
FROM customer_per_export
QUALIFY export_date = max(export_date) OVER (PARTITION BY customer_id)
