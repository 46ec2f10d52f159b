SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS monetary_score
FROM (
    SELECT customer_pk,
        max(max(date_day)) OVER () - max(date_day) AS recency_days,
        count(DISTINCT order_id) AS frequency,
        sum(total_item_cost)::DECIMAL(28, 2) AS monetary
    FROM star_rows WHERE date_day IS NOT NULL GROUP BY customer_pk
)
