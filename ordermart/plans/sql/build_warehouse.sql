SELECT
    model,
    if(model LIKE 'stg%', 'silver', 'gold') AS layer,
    if(model LIKE 'stg%', 'view', 'table') AS materialization,
    row_count,
    column_count::BIGINT AS column_count
FROM (VALUES
    ('stg_orders', (SELECT count(*) FROM stg_orders), 8),
    ('stg_order_items', (SELECT count(*) FROM stg_order_items), 7),
    ('stg_order_payments', (SELECT count(*) FROM stg_order_payments), 5),
    ('stg_order_reviews', (SELECT count(*) FROM stg_order_reviews), 7),
    ('stg_customers', (SELECT count(*) FROM stg_customers), 5),
    ('stg_sellers', (SELECT count(*) FROM stg_sellers), 4),
    ('stg_products', (SELECT count(*) FROM stg_products), 9),
    ('stg_geolocation', (SELECT count(*) FROM stg_geolocation), 5),
    ('stg_product_category', (SELECT count(*) FROM stg_product_category), 2),
    ('dim_customers', (SELECT count(*) FROM dim_customers), 7),
    ('dim_products', (SELECT count(*) FROM dim_products), 8),
    ('dim_date', (SELECT count(*) FROM dim_date), 36),
    ('fct_order', (SELECT count(*) FROM fct_order), 22)
) AS models (model, row_count, column_count)
