SELECT order_id, count(*) AS child_rows FROM stg_order_items ANTI JOIN stg_orders USING (order_id) GROUP BY order_id
