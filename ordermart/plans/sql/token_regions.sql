SELECT customer_id, customer_state, ifnull(region, 'Unknown') AS customer_region
FROM stg_customers LEFT JOIN state_regions ON state = customer_state
