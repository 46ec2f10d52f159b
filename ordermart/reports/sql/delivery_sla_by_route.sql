SELECT seller_state, customer_state, count(*) AS items, avg(is_delivery_delayed) AS late_rate,
    list_sort(list(actual_delivery_days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(actual_delivery_days))[(count(*) * 9 + 9) // 10] AS p90_days
FROM star_rows LEFT JOIN seller_places USING (seller_id)
WHERE actual_delivery_days IS NOT NULL AND estimated_delivery_days IS NOT NULL
GROUP BY seller_state, customer_state
