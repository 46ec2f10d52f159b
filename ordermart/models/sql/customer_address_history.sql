WITH observations AS (
    SELECT DISTINCT customer_unique_id, order_purchase_at, customer_zip_code_prefix, customer_state
    FROM stg_orders JOIN stg_customers USING (customer_id)
    WHERE order_purchase_at IS NOT NULL
), moves AS (
    SELECT *, row_number() OVER life AS place
    FROM observations
    WINDOW life AS (
        PARTITION BY customer_unique_id
        ORDER BY order_purchase_at, customer_zip_code_prefix NULLS LAST, customer_state NULLS LAST
    )
    QUALIFY place = 1
        OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER life
        OR customer_state IS DISTINCT FROM lag(customer_state) OVER life
)
SELECT customer_unique_id, row_number() OVER life AS version, customer_zip_code_prefix, customer_state,
    order_purchase_at AS valid_from, lead(order_purchase_at) OVER life AS valid_to
FROM moves
WINDOW life AS (PARTITION BY customer_unique_id ORDER BY place)
