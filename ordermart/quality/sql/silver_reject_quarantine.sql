WITH blamed (table_name, blame) AS (
    SELECT 'raw_orders', CASE WHEN order_id IS NULL THEN 'order_id' WHEN customer_id IS NULL THEN 'customer_id' END
    FROM raw_orders
    UNION ALL SELECT 'raw_order_items', CASE
        WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id'
        WHEN price IS NULL THEN 'price' WHEN price < 0 THEN 'price<'
        WHEN freight_value IS NULL THEN 'freight_value' WHEN freight_value < 0 THEN 'freight_value<' END
    FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', CASE
        WHEN order_id IS NULL THEN 'order_id'
        WHEN payment_installments IS NULL THEN 'payment_installments'
        WHEN payment_installments < 1 THEN 'payment_installments<'
        WHEN payment_value IS NULL THEN 'payment_value' WHEN payment_value < 0 THEN 'payment_value<' END
    FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', CASE
        WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' END
    FROM raw_order_reviews
    UNION ALL SELECT 'raw_customers', CASE
        WHEN customer_id IS NULL THEN 'customer_id' WHEN customer_unique_id IS NULL THEN 'customer_unique_id' END
    FROM raw_customers
    UNION ALL SELECT 'raw_sellers', 'seller_id' FROM raw_sellers WHERE seller_id IS NULL
    UNION ALL SELECT 'raw_products', 'product_id' FROM raw_products WHERE product_id IS NULL
    UNION ALL SELECT 'raw_geolocation', 'geolocation_zip_code_prefix' FROM raw_geolocation
    WHERE geolocation_zip_code_prefix IS NULL
    UNION ALL SELECT 'raw_product_category', CASE
        WHEN string_field_0 IS NULL THEN 'string_field_0' WHEN string_field_1 IS NULL THEN 'string_field_1' END
    FROM raw_product_category
)
SELECT table_name, rtrim(blame, '<') AS column_name, if(blame LIKE '%<', 'below_minimum', 'missing') AS reason,
    count(*) AS rejected_rows
FROM blamed
WHERE blame IS NOT NULL
GROUP BY ALL
