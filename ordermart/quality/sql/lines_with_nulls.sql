SELECT 'order_id' AS column_name, * FROM stg_order_items WHERE order_id IS NULL
UNION ALL SELECT 'order_item_id', * FROM stg_order_items WHERE order_item_id IS NULL
UNION ALL SELECT 'product_id', * FROM stg_order_items WHERE product_id IS NULL
UNION ALL SELECT 'seller_id', * FROM stg_order_items WHERE seller_id IS NULL
UNION ALL SELECT 'price', * FROM stg_order_items WHERE price IS NULL
UNION ALL SELECT 'freight_value', * FROM stg_order_items WHERE freight_value IS NULL
