SELECT * REPLACE (
    trim(seller_id, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS seller_id,
    lower(trim(seller_city, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS seller_city,
    upper(trim(seller_state, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS seller_state
)
FROM raw_sellers
WHERE seller_id IS NOT NULL
