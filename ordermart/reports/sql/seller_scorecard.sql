SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, sum(item_price)::DECIMAL(28, 2) AS revenue,
    avg((order_delivered_carrier_at > shipping_limit_at)::INT) AS missed_handover_rate,
    avg(is_delivery_delayed)
        FILTER (order_delivered_customer_at IS NOT NULL AND order_estimated_delivery_at IS NOT NULL) AS late_rate,
    any_value(mean_review_score) AS mean_review_score
FROM fct_order
LEFT JOIN (
    SELECT seller_id, avg(review_score) AS mean_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM fct_order) JOIN latest_review_per_order USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY seller_id
) USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
