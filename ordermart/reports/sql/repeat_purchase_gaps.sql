SELECT *, row_number() OVER life AS order_number,
    date_sub('day', lag(order_purchase_at) OVER life, order_purchase_at) AS days_since_previous
FROM (
    SELECT customer_unique_id, order_id, min(order_purchase_at) AS order_purchase_at
    FROM stg_orders JOIN stg_customers USING (customer_id)
    WHERE order_purchase_at IS NOT NULL
    GROUP BY 1, 2
)
WINDOW life AS (PARTITION BY customer_unique_id ORDER BY order_purchase_at, order_id)
