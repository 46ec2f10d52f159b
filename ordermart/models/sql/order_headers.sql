-- Every bronze header and every update, cleaned alike. A bronze header has no update_id.
SELECT
    update_id,
    exported_at,
    order_id IS NOT NULL AND customer_id IS NOT NULL AS is_kept,
    order_id AS raw_order_id,
    customer_id AS raw_customer_id,
    [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date] AS texts,
    list_transform(texts, lambda t: CASE
        WHEN NOT regexp_full_match(t, ' *\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)? *')
            THEN NULL
        WHEN regexp_matches(t, ':.*[Z+-]') THEN try_cast(trim(t) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        ELSE try_cast(trim(t) AS TIMESTAMP) END) AS times,
    trim(order_id, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS trimmed_order_id,
    trim(customer_id, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS trimmed_customer_id,
    upper(order_status) AS order_status
FROM (
    SELECT * FROM raw_orders
    UNION ALL BY NAME
    SELECT * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at) FROM raw_order_updates
)
