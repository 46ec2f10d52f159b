SELECT
    order_id, order_item_id, product_id, seller_id,
    list_transform([shipping_limit_date], lambda t: CASE
        WHEN NOT regexp_full_match(t, ' *\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)? *')
            THEN NULL
        WHEN regexp_matches(t, ':.*[Z+-]') THEN try_cast(trim(t) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        ELSE try_cast(trim(t) AS TIMESTAMP) END)[1] AS shipping_limit_at,
    price, freight_value
FROM raw_order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND price >= 0 AND freight_value >= 0
