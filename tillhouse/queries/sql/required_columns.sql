SELECT feed, unnest(names) AS column_name, names[1] AS id_column
FROM (
    VALUES ('customers', ['customer_id']),
           ('products', ['product_id', 'product_name', 'category']),
           ('stores', ['store_id', 'store_name', 'city']),
           ('sales_historical', ['transaction_id', 'customer_id', 'product_id', 'store_id']),
           ('sales_incremental', ['transaction_id', 'customer_id', 'product_id', 'store_id'])
) AS feeds(feed, names)
