SELECT *
FROM (
    SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, first_name, last_name, city, state,
           CASE WHEN strftime(TRY_CAST(signup_date AS DATE), '%Y-%m-%d') = signup_date AND signup_date >= '0001'
                THEN TRY_CAST(signup_date AS DATE) END AS signup_date,
           loyalty_segment, source_system, export_date
    FROM union_sources
    WHERE customer_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY customer_id, export_date
    ORDER BY source_system, first_name, last_name, city, state, signup_date, loyalty_segment
) = 1
