SELECT date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter, month(date_key)::INT AS month,
       monthname(date_key) AS month_name, weekofyear(date_key)::INT AS week_of_year,
       day(date_key)::INT AS day_of_month, dayname(date_key) AS day_name, isodow(date_key) >= 6 AS is_weekend,
       year(date_key - INTERVAL 3 MONTH)::INT AS fiscal_year, count(transaction_id) AS txn_count
FROM (SELECT range::DATE AS date_key FROM range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
LEFT JOIN fact_incremental ON transaction_date = date_key
GROUP BY date_key
