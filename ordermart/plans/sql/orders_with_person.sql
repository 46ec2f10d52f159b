SELECT customer_id, order_id, customer_unique_id FROM stg_orders JOIN stg_customers USING (customer_id)
