SELECT * EXCLUDE (feed, export_date, reason), export_date, reason FROM checked_sales WHERE reason IS NOT NULL
