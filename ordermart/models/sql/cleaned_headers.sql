SELECT
    trimmed_order_id AS order_id,
    trimmed_customer_id AS customer_id,
    order_status,
    times[1] AS order_purchase_at,
    times[2] AS order_approved_at,
    times[3] AS order_delivered_carrier_at,
    times[4] AS order_delivered_customer_at,
    times[5] AS order_estimated_delivery_at,
    update_id,
    exported_at
FROM order_headers
WHERE is_kept
