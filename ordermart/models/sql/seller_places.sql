SELECT seller_id, min(seller_zip_code_prefix) AS seller_zip_code_prefix, min(seller_state) AS seller_state
FROM stg_sellers
GROUP BY seller_id
