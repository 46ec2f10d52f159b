SELECT date_day, orders,
    quarter_of_year, quarter_start_date, quarter_end_date, year_number, year_start_date, year_end_date
FROM daily_orders JOIN day_attributes USING (date_day)
