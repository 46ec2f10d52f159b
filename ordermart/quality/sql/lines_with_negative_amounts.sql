SELECT 'price' AS column_name, * FROM raw_order_items WHERE price < 0
UNION ALL SELECT 'freight_value', * FROM raw_order_items WHERE freight_value < 0
