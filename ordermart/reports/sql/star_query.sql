SELECT month_start_date, customer_region, category,
    count(*) AS items,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_pk) AS customers,
    sum(item_price)::DECIMAL(28, 2) AS revenue,
    sum(item_freight_value)::DECIMAL(28, 2) AS freight,
    avg(is_delivery_delayed) AS late_rate
FROM star_rows
GROUP BY ALL
