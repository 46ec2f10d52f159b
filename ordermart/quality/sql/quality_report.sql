WITH nulls AS (
    SELECT 'stg_customers' AS model, * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['customer_id', 'customer_unique_id'])) FROM stg_customers) ON *)
    UNION ALL SELECT 'stg_orders', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['order_id', 'customer_id'])) FROM stg_orders) ON *)
    UNION ALL SELECT 'stg_sellers', 'seller_id', count(*) - count(seller_id) FROM stg_sellers
    UNION ALL SELECT 'stg_products', 'product_id', count(*) - count(product_id) FROM stg_products
    UNION ALL SELECT 'stg_product_category', 'product_category_name', count(*) - count(product_category_name)
        FROM stg_product_category
    UNION ALL SELECT 'stg_geolocation', 'geolocation_zip_code_prefix', count(*) - count(geolocation_zip_code_prefix)
        FROM stg_geolocation
    UNION ALL SELECT 'stg_order_items', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE shipping_limit_at)) FROM stg_order_items) ON *)
    UNION ALL SELECT 'stg_order_payments', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM stg_order_payments) ON *)
    UNION ALL SELECT 'stg_order_reviews', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['review_id', 'review_score'])) FROM stg_order_reviews) ON *)
    UNION ALL SELECT 'fct_order', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['order_item_pk', 'customer_pk', 'is_delivery_delayed', 'item_price']))
        FROM fct_order) ON *)
), negatives AS (
    SELECT 'stg_order_items', 'price', count(*) FROM stg_order_items WHERE price < 0
    UNION ALL SELECT 'stg_order_items', 'freight_value', count(*) FROM stg_order_items WHERE freight_value < 0
    UNION ALL SELECT 'stg_order_payments', 'payment_installments', count(*) FROM stg_order_payments
        WHERE payment_installments < 0
    UNION ALL SELECT 'stg_order_payments', 'payment_value', count(*) FROM stg_order_payments WHERE payment_value < 0
    UNION ALL SELECT 'stg_order_reviews', 'review_score', count(*) FROM stg_order_reviews WHERE review_score < 0
    UNION ALL SELECT 'fct_order', 'item_price', count(*) FROM fct_order WHERE item_price < 0
), repeats AS (
    SELECT model, column_name, count(key_value)
    FROM (VALUES
        ('stg_customers', 'customer_id'), ('stg_orders', 'order_id'), ('stg_sellers', 'seller_id'),
        ('stg_products', 'product_id'), ('stg_product_category', 'product_category_name'),
        ('fct_order', 'order_item_pk')
    ) AS tested (model, column_name)
    LEFT JOIN repeated_keys USING (model, column_name)
    GROUP BY ALL
)
SELECT model, column_name, check_name, failures, failures = 0 AS passed
FROM (
    SELECT *, 'not_null' FROM nulls
    UNION ALL SELECT *, 'not_negative' FROM negatives
    UNION ALL SELECT *, 'unique' FROM repeats
    UNION ALL SELECT 'fct_order', 'customer_pk', count(*), 'relationships' FROM fct_order
        WHERE customer_pk NOT IN (SELECT customer_pk FROM dim_customers)
    UNION ALL SELECT 'fct_order', 'is_delivery_delayed', count(*), 'expression_is_true' FROM fct_order
        WHERE is_delivery_delayed NOT IN (0, 1)
) AS counted (model, column_name, failures, check_name)
