SELECT * FROM quality_report
UNION ALL SELECT 'fct_order', 'product_pk', 'not_null', count(*), count(*) = 0 FROM fct_order WHERE product_pk IS NULL
UNION ALL SELECT 'fct_order', 'item_freight_value', 'not_negative', count(*), count(*) = 0 FROM fct_order
    WHERE item_freight_value < 0
UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values', count(*), count(*) = 0 FROM unknown_statuses
