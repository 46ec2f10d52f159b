SELECT 'stg_orders' AS model, count(*) AS rows_before, count(DISTINCT t) AS rows_after FROM stg_orders t
UNION ALL SELECT 'stg_order_items', count(*), count(DISTINCT t) FROM stg_order_items t
UNION ALL SELECT 'stg_order_payments', count(*), count(DISTINCT t) FROM stg_order_payments t
UNION ALL SELECT 'stg_order_reviews', count(*), count(DISTINCT t) FROM stg_order_reviews t
UNION ALL SELECT 'stg_customers', count(*), count(DISTINCT t) FROM stg_customers t
UNION ALL SELECT 'stg_sellers', count(*), count(DISTINCT t) FROM stg_sellers t
UNION ALL SELECT 'stg_products', count(*), count(DISTINCT t) FROM stg_products t
UNION ALL SELECT 'stg_geolocation', count(*), count(DISTINCT t) FROM stg_geolocation t
UNION ALL SELECT 'stg_product_category', count(*), count(DISTINCT t) FROM stg_product_category t
