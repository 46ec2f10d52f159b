SELECT
    order_id,
    ifnull(items, 0) AS items,
    ifnull(payments, 0) AS payments,
    ifnull(charged, 0)::DECIMAL(28, 2) AS items_total,
    ifnull(paid, 0)::DECIMAL(28, 2) AS paid_total
FROM (SELECT order_id, count(*) AS items, sum(price) + sum(freight_value) AS charged FROM stg_order_items GROUP BY 1)
FULL JOIN (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid FROM stg_order_payments GROUP BY 1)
    USING (order_id)
