SELECT
    md5(customer_unique_id) AS customer_pk,
    customer_unique_id,
    customer_city,
    customer_state,
    ifnull(region, 'Unknown') AS customer_region,
    CASE
        WHEN total_orders >= 11 THEN 'VIP'
        WHEN total_orders >= 6 THEN 'Loyal'
        WHEN total_orders >= 3 THEN 'Regular'
        WHEN total_orders >= 1 THEN 'Casual'
        ELSE 'New'
    END AS customer_segment,
    total_orders
FROM (
    SELECT
        customer_unique_id,
        first(customer_city ORDER BY customer_id, customer_city NULLS LAST, customer_state NULLS LAST)
            AS customer_city,
        first(customer_state ORDER BY customer_id, customer_city NULLS LAST, customer_state NULLS LAST)
            AS customer_state,
        count(order_id) AS total_orders
    FROM stg_customers LEFT JOIN stg_orders USING (customer_id)
    GROUP BY customer_unique_id
)
LEFT JOIN state_regions ON state = customer_state
