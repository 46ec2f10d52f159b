SELECT order_status, count(*) AS row_count
FROM stg_orders
WHERE order_status
    NOT IN ('CREATED', 'APPROVED', 'INVOICED', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELED', 'UNAVAILABLE')
GROUP BY order_status
