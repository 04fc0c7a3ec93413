SELECT *,
       EXISTS (
           SELECT * FROM touched_sale_dates
           WHERE year(transaction_date) = monthly.year AND monthname(transaction_date) = monthly.month_name
       ) AS refreshed
FROM monthly_revenue_by_category AS monthly
