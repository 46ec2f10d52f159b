-- Only the assertions that a silver model's own conditions do not already ensure appear here.
WITH good_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_orders) QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), good_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_customers) QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), good_sellers AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_sellers) QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
), good_products AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_products) QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), good_categories AS (
    SELECT * FROM (SELECT DISTINCT * FROM stg_product_category)
    QUALIFY count(*) OVER (PARTITION BY product_category_name) = 1
), good_items AS (
    SELECT DISTINCT * FROM stg_order_items WHERE product_id IS NOT NULL AND seller_id IS NOT NULL
), good_payments AS (
    SELECT DISTINCT * FROM stg_order_payments WHERE payment_sequential IS NOT NULL AND payment_type IS NOT NULL
), good_reviews AS (
    SELECT DISTINCT * FROM stg_order_reviews WHERE review_score >= 0
), built_lines AS (
    SELECT count(*) OVER (PARTITION BY order_id || '-' || order_item_id) AS sharing
    FROM good_items JOIN good_orders USING (order_id) JOIN good_customers USING (customer_id)
), counted (model, rows_in, distinct_rows, published_rows) AS (
    SELECT 'stg_orders', count(*), count(DISTINCT t), (SELECT count(*) FROM good_orders) FROM stg_orders t
    UNION ALL
    SELECT 'stg_customers', count(*), count(DISTINCT t), (SELECT count(*) FROM good_customers) FROM stg_customers t
    UNION ALL
    SELECT 'stg_sellers', count(*), count(DISTINCT t), (SELECT count(*) FROM good_sellers) FROM stg_sellers t
    UNION ALL
    SELECT 'stg_products', count(*), count(DISTINCT t), (SELECT count(*) FROM good_products) FROM stg_products t
    UNION ALL
    SELECT 'stg_product_category', count(*), count(DISTINCT t), (SELECT count(*) FROM good_categories)
    FROM stg_product_category t
    UNION ALL
    SELECT 'stg_order_items', count(*), count(DISTINCT t), (SELECT count(*) FROM good_items) FROM stg_order_items t
    UNION ALL
    SELECT 'stg_order_payments', count(*), count(DISTINCT t), (SELECT count(*) FROM good_payments)
    FROM stg_order_payments t
    UNION ALL
    SELECT 'stg_order_reviews', count(*), count(DISTINCT t), (SELECT count(*) FROM good_reviews)
    FROM stg_order_reviews t
    UNION ALL
    SELECT 'stg_geolocation', count(*), count(DISTINCT t), count(DISTINCT t) FROM stg_geolocation t
    UNION ALL
    SELECT 'dim_customers', count(*), count(*), count(*) FROM (SELECT DISTINCT customer_unique_id FROM good_customers)
    UNION ALL
    SELECT 'dim_products', count(*), count(*), count(*)
    FROM good_products LEFT JOIN good_categories USING (product_category_name)
    UNION ALL
    SELECT 'dim_date', count(*), count(*), count(*) FROM dim_date
    UNION ALL
    SELECT 'fct_order', count(*), count(*), count(*) FILTER (sharing = 1) FROM built_lines
)
SELECT model, rows_in, rows_in - distinct_rows AS repeat_rows, distinct_rows - published_rows AS quarantined_rows,
    published_rows
FROM counted
