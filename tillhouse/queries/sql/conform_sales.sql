SELECT * EXCLUDE (feed, export_date), export_date FROM parsed_sales
