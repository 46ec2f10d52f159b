SELECT order_id, order_item_id, price, freight_value, (price + freight_value)::DECIMAL(19, 2) AS total_item_cost
FROM stg_order_items
