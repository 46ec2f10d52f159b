SELECT customer_region, customer_segment,
    count(*) AS customers,
    sum(total_orders)::BIGINT AS total_orders,
    ifnull(sum(items), 0)::BIGINT AS items,
    ifnull(sum(item_cost), 0)::DECIMAL(28, 2) AS item_cost,
    ifnull(sum(paid), 0)::DECIMAL(28, 2) AS paid
FROM dim_customers
LEFT JOIN (SELECT customer_pk, count(*) AS items, sum(total_item_cost) AS item_cost FROM fct_order GROUP BY 1)
    USING (customer_pk)
LEFT JOIN (
    SELECT customer_pk, sum(total_order_payment_value) AS paid
    FROM (SELECT DISTINCT customer_pk, order_id, total_order_payment_value FROM fct_order)
    GROUP BY 1
) USING (customer_pk)
GROUP BY customer_region, customer_segment
