SELECT *
FROM (
    SELECT store_id, store_name, city, state, store_type,
           CASE WHEN strftime(TRY_CAST(opened_date AS DATE), '%Y-%m-%d') = opened_date AND opened_date >= '0001'
                THEN TRY_CAST(opened_date AS DATE) END AS opened_date,
           source_system, export_date
    FROM raw_stores
    WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND city IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY store_id, export_date
    ORDER BY source_system, store_name, city, state, store_type, opened_date
) = 1
