SELECT * EXCLUDE (export_date)
FROM product_per_export
QUALIFY export_date = max(export_date) OVER (PARTITION BY product_id)
