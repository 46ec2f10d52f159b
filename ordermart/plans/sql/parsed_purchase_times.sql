SELECT texts[1] AS order_purchase_timestamp, times[1] AS cleaned_order_purchase_timestamp
FROM order_headers
WHERE update_id IS NULL
