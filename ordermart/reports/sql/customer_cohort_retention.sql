WITH purchases AS (
    SELECT customer_pk, month_start_date, min(month_start_date) OVER (PARTITION BY customer_pk) AS cohort_month
    FROM star_rows WHERE date_day IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start_date) AS months_since,
    count(DISTINCT customer_pk) AS customers, cohort_size, customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_pk) AS cohort_size FROM purchases GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
