SELECT
    raw_order_id AS order_id, trimmed_order_id AS cleaned_order_id,
    raw_customer_id AS customer_id, trimmed_customer_id AS cleaned_customer_id
FROM order_headers
WHERE update_id IS NULL
