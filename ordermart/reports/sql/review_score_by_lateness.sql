SELECT order_delivered_customer_at::DATE - order_estimated_delivery_at::DATE AS days_late,
    count(*) AS orders, avg(review_score) AS mean_score, avg((review_score <= 2)::INT) AS low_score_rate
FROM stg_orders JOIN latest_review_per_order USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY 1
