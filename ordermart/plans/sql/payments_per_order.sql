SELECT
    order_id,
    sum(payment_value)::DECIMAL(28, 2) AS total_order_payment_value,
    count(payment_sequential) AS payment_methods_count
FROM stg_order_payments
GROUP BY order_id
