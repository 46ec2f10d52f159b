SELECT customer_unique_id, count(*) AS total_orders FROM orders_with_person GROUP BY 1
