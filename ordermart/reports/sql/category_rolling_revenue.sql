WITH daily AS (
    SELECT category, date_day, iso_week_start_date, month_start_date, sum(item_price) AS revenue
    FROM star_rows WHERE date_day IS NOT NULL GROUP BY ALL
)
SELECT now.category, now.date_day, now.revenue::DECIMAL(28, 2) AS revenue,
    (sum(past.revenue) FILTER (past.date_day >= now.date_day - 27))::DECIMAL(28, 2) AS revenue_28d,
    (sum(past.revenue) FILTER (past.date_day >= now.iso_week_start_date))::DECIMAL(28, 2) AS week_to_date,
    (sum(past.revenue) FILTER (past.date_day >= now.month_start_date))::DECIMAL(28, 2) AS month_to_date
FROM daily now
JOIN daily past ON past.category IS NOT DISTINCT FROM now.category
    AND past.date_day BETWEEN now.date_day - 31 AND now.date_day
GROUP BY now.category, now.date_day, now.revenue
