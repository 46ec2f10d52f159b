SELECT date_day, ifnull(orders, 0) AS orders
FROM (SELECT unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day FROM daily_orders)
LEFT JOIN daily_orders USING (date_day)
