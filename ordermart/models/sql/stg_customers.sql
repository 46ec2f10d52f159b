SELECT * FROM raw_customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
