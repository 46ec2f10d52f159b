SELECT date_day, orders,
    day_of_week, day_of_week_iso, day_of_week_name, day_of_week_name_short, day_of_month, day_of_year
FROM daily_orders JOIN day_attributes USING (date_day)
