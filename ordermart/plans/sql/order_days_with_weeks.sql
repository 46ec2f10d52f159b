SELECT date_day, orders, week_start_date, week_end_date, week_of_year,
    prior_year_week_start_date, prior_year_week_end_date, prior_year_week_of_year
FROM daily_orders JOIN day_attributes USING (date_day)
