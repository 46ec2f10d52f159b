SELECT
    order_id, order_item_id,
    ifnull(total_order_payment_value, 0) AS total_order_payment_value,
    ifnull(payment_methods_count, 0) AS payment_methods_count
FROM stg_order_items LEFT JOIN payments_per_order USING (order_id)
