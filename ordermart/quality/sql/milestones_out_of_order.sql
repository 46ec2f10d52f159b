SELECT 'approval_after_purchase' AS rule_name, * FROM stg_orders
WHERE order_approved_at < order_purchase_at
UNION ALL SELECT 'carrier_after_approval', * FROM stg_orders
WHERE order_delivered_carrier_at < order_approved_at
UNION ALL SELECT 'delivery_after_carrier', * FROM stg_orders
WHERE order_delivered_customer_at < order_delivered_carrier_at
