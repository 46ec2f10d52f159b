SELECT formatted.*, ifnull(region, 'Unknown') AS customer_region
FROM (
    SELECT * REPLACE (
        lower(trim(customer_city, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS customer_city,
        upper(trim(customer_state, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS customer_state
    )
    FROM stg_customers
) AS formatted
LEFT JOIN state_regions ON state = customer_state
