SELECT date_day, orders, prior_date_day, next_date_day, prior_year_date_day, prior_year_over_year_date_day
FROM daily_orders JOIN day_attributes USING (date_day)
