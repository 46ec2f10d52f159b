WITH given AS (
    SELECT 'raw_orders' AS table_name, count(*) AS kept,
        unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
            'order_delivered_customer_date', 'order_estimated_delivery_date']) AS column_name,
        unnest([count(texts[1]), count(texts[2]), count(texts[3]), count(texts[4]), count(texts[5])]) AS filled,
        unnest([count(times[1]), count(times[2]), count(times[3]), count(times[4]), count(times[5])]) AS converted
    FROM order_headers WHERE is_kept AND update_id IS NULL
    UNION ALL SELECT 'raw_order_items', count(*), 'shipping_limit_date', count(shipping_limit_date),
        (SELECT count(shipping_limit_at) FROM stg_order_items)
    FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND price >= 0 AND freight_value >= 0
    UNION ALL SELECT 'raw_order_reviews', count(*), unnest(['review_creation_date', 'review_answer_timestamp']),
        unnest([count(review_creation_date), count(review_answer_timestamp)]),
        unnest((SELECT [count(review_creation_at), count(review_answer_at)] FROM stg_order_reviews))
    FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    UNION ALL SELECT 'raw_geolocation', count(*), unnest(['geolocation_lat', 'geolocation_lng']),
        unnest([count(geolocation_lat), count(geolocation_lng)]),
        unnest((SELECT [count(geolocation_lat), count(geolocation_lng)] FROM stg_geolocation))
    FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
)
SELECT table_name, column_name,
    kept - filled AS null_rows, filled - converted AS failed_rows, converted AS converted_rows
FROM given
