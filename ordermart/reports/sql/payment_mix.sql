SELECT date_trunc('month', purchased)::DATE AS month_start_date, payment_type,
    count(*) AS payments,
    count(DISTINCT order_id) AS orders,
    sum(payment_value)::DECIMAL(28, 2) AS paid,
    avg(payment_installments) AS mean_installments,
    paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY month_start_date), 0)::DOUBLE AS value_share
FROM standardize_payment_type
LEFT JOIN (SELECT order_id, min(order_purchase_at) AS purchased FROM stg_orders GROUP BY 1) USING (order_id)
GROUP BY month_start_date, payment_type
