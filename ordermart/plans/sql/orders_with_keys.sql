SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
