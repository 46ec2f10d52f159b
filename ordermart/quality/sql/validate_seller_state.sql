SELECT seller_id, seller_state, region IS NOT NULL AS is_known_state
FROM stg_sellers LEFT JOIN state_regions ON state = seller_state
