-- Each fact row once, with the attributes of its dimensions.
SELECT fct_order.*, customer_city, customer_state, customer_region, product_id, category,
    date_day, month_start_date, iso_week_start_date
FROM fct_order
LEFT JOIN dim_customers USING (customer_pk)
LEFT JOIN product_categories USING (product_pk)
LEFT JOIN dim_date ON date_day = order_purchase_date
