SELECT
    order_id, order_delivered_customer_at, order_estimated_delivery_at,
    ifnull(order_delivered_customer_at > order_estimated_delivery_at, false)::BIGINT AS is_delivery_delayed
FROM stg_orders
