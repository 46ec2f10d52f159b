WITH daily AS (
    SELECT date_day, customer_region, sum(item_price) AS revenue FROM star_rows WHERE date_day IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT date_day, prior_year_over_year_date_day AS earlier,
        unnest((SELECT list(DISTINCT customer_region) FROM daily)) AS region
    FROM dim_date
    WHERE date_day BETWEEN (SELECT min(date_day) FROM daily) AND (SELECT max(date_day) FROM daily)
)
SELECT grid.date_day, region AS customer_region,
    ifnull(now.revenue, 0)::DECIMAL(28, 2) AS revenue,
    ifnull(past.revenue, 0)::DECIMAL(28, 2) AS prior_year_revenue,
    ifnull(now.revenue, 0)::DOUBLE / nullif(past.revenue, 0)::DOUBLE AS growth_ratio
FROM grid
LEFT JOIN daily now ON now.date_day = grid.date_day AND now.customer_region = region
LEFT JOIN daily past ON past.date_day = earlier AND past.customer_region = region
