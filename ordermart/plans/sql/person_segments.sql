SELECT customer_unique_id, total_orders, customer_segment FROM dim_customers
