SELECT
    order_id,
    date_sub('day', order_purchase_at, order_delivered_customer_at) AS actual_elapsed_days,
    order_delivered_customer_at::DATE - order_purchase_at::DATE AS actual_calendar_days,
    date_sub('day', order_purchase_at, order_estimated_delivery_at) AS estimated_elapsed_days,
    order_estimated_delivery_at::DATE - order_purchase_at::DATE AS estimated_calendar_days
FROM stg_orders
