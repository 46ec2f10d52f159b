SELECT
    seller_city, lower(trim(seller_city, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS cleaned_seller_city,
    seller_state, upper(trim(seller_state, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS cleaned_seller_state
FROM raw_sellers
