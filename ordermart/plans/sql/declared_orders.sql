SELECT * FROM raw_orders
