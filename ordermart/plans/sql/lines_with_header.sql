SELECT * FROM stg_order_items JOIN stg_orders USING (order_id)
