SELECT * EXCLUDE (feed) FROM best_sale_per_feed WHERE feed = 'incremental'
