-- The fact, and beside it the zip prefix of the customer row that each of its rows was made from.
SELECT
    md5(order_id || '-' || order_item_id) AS order_item_pk,
    md5(customer_unique_id) AS customer_pk,
    md5(ifnull(product_id, '_null_')) AS product_pk,
    order_purchase_at::DATE AS order_purchase_date,
    order_id, order_item_id, order_status, seller_id,
    order_purchase_at, order_approved_at, order_delivered_carrier_at, order_delivered_customer_at,
    order_estimated_delivery_at, shipping_limit_at,
    price AS item_price,
    freight_value AS item_freight_value,
    price::DECIMAL(19, 2) + freight_value AS total_item_cost,
    (SELECT ifnull(sum(payment_value), 0) FROM stg_order_payments p WHERE p.order_id = line.order_id)::DECIMAL(28, 2)
        AS total_order_payment_value,
    (SELECT count(payment_sequential) FROM stg_order_payments p WHERE p.order_id = line.order_id)
        AS payment_methods_count,
    date_sub('day', order_purchase_at, order_delivered_customer_at) AS actual_delivery_days,
    date_sub('day', order_purchase_at, order_estimated_delivery_at) AS estimated_delivery_days,
    ifnull(order_delivered_customer_at > order_estimated_delivery_at, false)::BIGINT AS is_delivery_delayed,
    customer_zip_code_prefix
FROM stg_order_items line JOIN stg_orders USING (order_id) JOIN stg_customers USING (customer_id)
