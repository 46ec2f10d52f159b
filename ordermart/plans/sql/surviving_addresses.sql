SELECT DISTINCT ON (customer_unique_id) customer_unique_id, customer_id, customer_city, customer_state
FROM stg_customers
ORDER BY customer_id, customer_city NULLS LAST, customer_state NULLS LAST
