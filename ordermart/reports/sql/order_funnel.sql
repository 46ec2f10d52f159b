SELECT date_trunc('month', order_purchase_at)::DATE AS month_start_date,
    count(*) AS orders,
    count(order_approved_at) AS approved,
    count(order_delivered_carrier_at) AS shipped,
    count(order_delivered_customer_at) AS delivered,
    avg(epoch(order_approved_at - order_purchase_at) / 3600)
        FILTER (order_approved_at >= order_purchase_at) AS approval_hours,
    avg(epoch(order_delivered_carrier_at - order_approved_at) / 3600)
        FILTER (order_delivered_carrier_at >= order_approved_at) AS handover_hours,
    avg(epoch(order_delivered_customer_at - order_delivered_carrier_at) / 3600)
        FILTER (order_delivered_customer_at >= order_delivered_carrier_at) AS transit_hours
FROM stg_orders
GROUP BY 1
