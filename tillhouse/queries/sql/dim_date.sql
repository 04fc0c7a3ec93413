SELECT date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter, month(date_key)::INT AS month,
       monthname(date_key) AS month_name, weekofyear(date_key)::INT AS week_of_year,
       day(date_key)::INT AS day_of_month, dayname(date_key) AS day_name, isodow(date_key) >= 6 AS is_weekend,
       year(date_key - INTERVAL 3 MONTH)::INT AS fiscal_year
FROM (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS date_key
    FROM parsed_sales
)
