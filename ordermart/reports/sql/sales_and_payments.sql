SELECT star_query.*, paid
FROM star_query
JOIN (
    SELECT month_start_date, customer_region, category, sum(total_order_payment_value)::DECIMAL(28, 2) AS paid
    FROM (SELECT DISTINCT month_start_date, customer_region, category, order_id, total_order_payment_value FROM star_rows)
    GROUP BY ALL
) AS once_per_order
    ON star_query.month_start_date IS NOT DISTINCT FROM once_per_order.month_start_date
    AND star_query.customer_region IS NOT DISTINCT FROM once_per_order.customer_region
    AND star_query.category IS NOT DISTINCT FROM once_per_order.category
