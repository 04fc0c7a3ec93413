SELECT * EXCLUDE (export_date)
FROM store_per_export
QUALIFY export_date = max(export_date) OVER (PARTITION BY store_id)
