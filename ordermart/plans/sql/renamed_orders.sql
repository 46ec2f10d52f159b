SELECT * RENAME (
    order_purchase_timestamp AS order_purchase_at,
    order_delivered_carrier_date AS order_delivered_carrier_at,
    order_delivered_customer_date AS order_delivered_customer_at,
    order_estimated_delivery_date AS order_estimated_delivery_at
)
FROM raw_orders
