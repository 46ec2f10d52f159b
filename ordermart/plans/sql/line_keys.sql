SELECT
    order_id, order_item_id, product_id,
    md5(order_id || '-' || order_item_id) AS order_item_pk,
    md5(ifnull(product_id, '_null_')) AS product_pk
FROM stg_order_items
