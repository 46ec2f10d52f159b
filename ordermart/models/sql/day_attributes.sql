-- The calendar's attributes for each of its own days, and for each other day on which an order was purchased.
SELECT
    d AS date_day,
    d - 1 AS prior_date_day,
    d + 1 AS next_date_day,
    py AS prior_year_date_day,
    yoy AS prior_year_over_year_date_day,
    dayofweek(d) + 1 AS day_of_week,
    isodow(d) AS day_of_week_iso,
    dayname(d) AS day_of_week_name,
    strftime(d, '%a') AS day_of_week_name_short,
    day(d) AS day_of_month,
    dayofyear(d) AS day_of_year,
    d - dayofweek(d)::INT AS week_start_date,
    week_start_date + 6 AS week_end_date,
    yoy - dayofweek(yoy)::INT AS prior_year_week_start_date,
    prior_year_week_start_date + 6 AS prior_year_week_end_date,
    strftime(d, '%U')::BIGINT AS week_of_year,
    date_trunc('week', d)::DATE AS iso_week_start_date,
    iso_week_start_date + 6 AS iso_week_end_date,
    date_trunc('week', yoy)::DATE AS prior_year_iso_week_start_date,
    prior_year_iso_week_start_date + 6 AS prior_year_iso_week_end_date,
    week(d) AS iso_week_of_year,
    strftime(yoy, '%U')::BIGINT AS prior_year_week_of_year,
    week(yoy) AS prior_year_iso_week_of_year,
    month(d) AS month_of_year,
    monthname(d) AS month_name,
    strftime(d, '%b') AS month_name_short,
    date_trunc('month', d)::DATE AS month_start_date,
    last_day(d) AS month_end_date,
    date_trunc('month', py)::DATE AS prior_year_month_start_date,
    last_day(py) AS prior_year_month_end_date,
    quarter(d) AS quarter_of_year,
    date_trunc('quarter', d)::DATE AS quarter_start_date,
    (quarter_start_date + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end_date,
    year(d) AS year_number,
    make_date(year(d), 1, 1) AS year_start_date,
    make_date(year(d), 12, 31) AS year_end_date
FROM (
    SELECT d, (d - INTERVAL 1 YEAR)::DATE AS py, d - 364 AS yoy
    FROM (
        SELECT range::DATE AS d FROM range(DATE '2016-01-01', DATE '2026-12-31', INTERVAL 1 DAY)
        UNION
        SELECT order_purchase_at::DATE FROM stg_orders WHERE order_purchase_at IS NOT NULL
    )
)
