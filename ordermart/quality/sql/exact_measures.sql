WITH measures (model, column_name, amounts) AS (
    SELECT 'stg_order_items', 'price', list(price::DECIMAL(38, 9)) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'freight_value', list(freight_value::DECIMAL(38, 9)) FROM stg_order_items
    UNION ALL SELECT 'stg_products', 'product_weight_g', list(product_weight_g::DECIMAL(38, 9)) FROM stg_products
    UNION ALL SELECT 'stg_products', 'product_length_cm', list(product_length_cm::DECIMAL(38, 9)) FROM stg_products
    UNION ALL SELECT 'stg_products', 'product_height_cm', list(product_height_cm::DECIMAL(38, 9)) FROM stg_products
    UNION ALL SELECT 'stg_products', 'product_width_cm', list(product_width_cm::DECIMAL(38, 9)) FROM stg_products
)
SELECT model, column_name, ifnull(list_count(amounts), 0) AS value_count,
    list_sum(amounts) AS total, list_min(amounts) AS min_value, list_max(amounts) AS max_value
FROM measures
