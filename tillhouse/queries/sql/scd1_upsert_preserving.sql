SELECT latest.* REPLACE (earliest.signup_date AS signup_date, earliest.source_system AS source_system)
FROM dim_customer AS latest
JOIN customer_per_export AS earliest ON earliest.customer_id = latest.customer_id
QUALIFY earliest.export_date = min(earliest.export_date) OVER (PARTITION BY latest.customer_id)
