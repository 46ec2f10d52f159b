SELECT date_day, orders, iso_week_start_date, iso_week_end_date, iso_week_of_year,
    prior_year_iso_week_start_date, prior_year_iso_week_end_date, prior_year_iso_week_of_year
FROM daily_orders JOIN day_attributes USING (date_day)
