SELECT customer_unique_id, total_orders FROM dim_customers
