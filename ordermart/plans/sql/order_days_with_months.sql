SELECT date_day, orders, month_of_year, month_name, month_name_short, month_start_date, month_end_date,
    prior_year_month_start_date, prior_year_month_end_date
FROM daily_orders JOIN day_attributes USING (date_day)
