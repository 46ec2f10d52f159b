-- The summary of a trace of every order that the update feed names.
SELECT
    trim(order_id, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS order_id,
    count(*) FILTER (kind = 'header') AS header_rows,
    count(*) FILTER (kind = 'item') AS item_rows,
    count(*) FILTER (kind = 'payment') AS payment_rows,
    count(*) FILTER (kind = 'review') AS review_rows,
    count(*) FILTER (kind = 'fact') AS fact_rows,
    ifnull(sum(amount) FILTER (kind = 'item'), 0)::DECIMAL(28, 2) AS billed,
    ifnull(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(28, 2) AS paid,
    ifnull(sum(amount) FILTER (kind = 'fact'), 0)::DECIMAL(28, 2) AS fact_cost
FROM (
    SELECT order_id, 'asked' AS kind, NULL::DECIMAL(28, 2) AS amount FROM raw_order_updates WHERE order_id IS NOT NULL
    UNION ALL SELECT order_id, 'header', NULL FROM raw_orders
    UNION ALL SELECT order_id, 'item', ifnull(price, 0) + ifnull(freight_value, 0) FROM raw_order_items
    UNION ALL SELECT order_id, 'payment', payment_value FROM raw_order_payments
    UNION ALL SELECT order_id, 'review', NULL FROM raw_order_reviews
    UNION ALL SELECT order_id, 'fact', total_item_cost FROM fct_order
)
GROUP BY 1
HAVING bool_or(kind = 'asked')
