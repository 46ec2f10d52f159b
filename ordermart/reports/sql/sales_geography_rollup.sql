SELECT
    year(order_purchase_date) AS year_number,
    CASE grouping(customer_region, customer_state, customer_city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total' END AS level,
    customer_region, customer_state, customer_city,
    sum(item_price)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_pk) AS customers
FROM star_rows
WHERE order_purchase_date IS NOT NULL
GROUP BY year_number, ROLLUP (customer_region, customer_state, customer_city)
