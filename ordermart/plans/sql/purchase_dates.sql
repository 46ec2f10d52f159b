SELECT order_id, order_purchase_at, order_purchase_at::DATE AS order_purchase_date FROM stg_orders
