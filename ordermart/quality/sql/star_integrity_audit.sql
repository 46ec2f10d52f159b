WITH children (child, key) AS (
    SELECT 1, customer_pk FROM fct_order
    UNION ALL SELECT 2, product_pk FROM fct_order
    UNION ALL SELECT 3, order_purchase_date::VARCHAR FROM fct_order
    UNION ALL SELECT 4, seller_id FROM fct_order
    UNION ALL SELECT 5, order_id FROM stg_order_payments
    UNION ALL SELECT 6, order_id FROM stg_order_reviews
    UNION ALL SELECT 7, customer_id FROM stg_orders
    UNION ALL SELECT 8, customer_zip_code_prefix FROM stg_customers
), parents (child, key) AS (
    SELECT 1, customer_pk FROM dim_customers
    UNION ALL SELECT 2, product_pk FROM dim_products
    UNION ALL SELECT 3, date_day::VARCHAR FROM dim_date
    UNION ALL SELECT 4, seller_id FROM stg_sellers
    UNION ALL SELECT unnest([5, 6]), order_id FROM stg_orders
    UNION ALL SELECT 7, customer_id FROM stg_customers
    UNION ALL SELECT 8, geolocation_zip_code_prefix FROM stg_geolocation
), matched AS (
    SELECT child, key, ifnull(found, 0) AS found
    FROM children LEFT JOIN (SELECT child, key, count(*) AS found FROM parents GROUP BY ALL) USING (child, key)
)
SELECT
    child_model, child_column,
    count(found) AS child_rows,
    count(found) FILTER (key IS NULL) AS null_rows,
    count(key) FILTER (found = 0) AS orphan_rows,
    count(key) FILTER (found > 1) AS ambiguous_rows
FROM (VALUES
    (1, 'fct_order', 'customer_pk'), (2, 'fct_order', 'product_pk'), (3, 'fct_order', 'order_purchase_date'),
    (4, 'fct_order', 'seller_id'), (5, 'stg_order_payments', 'order_id'), (6, 'stg_order_reviews', 'order_id'),
    (7, 'stg_orders', 'customer_id'), (8, 'stg_customers', 'customer_zip_code_prefix')
) AS foreign_keys (child, child_model, child_column)
LEFT JOIN matched USING (child)
GROUP BY child_model, child_column
