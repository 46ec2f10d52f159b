SELECT dim_date.*, ifnull(orders, 0) AS orders FROM dim_date LEFT JOIN daily_orders USING (date_day)
