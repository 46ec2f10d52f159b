SELECT model, column_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'stg_customers' AS model, 'customer_id' AS column_name, customer_id AS key_value FROM stg_customers
    UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
    UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id FROM stg_sellers
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'stg_product_category', 'product_category_name', product_category_name FROM stg_product_category
    UNION ALL SELECT 'fct_order', 'order_item_pk', order_item_pk FROM fct_order
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
