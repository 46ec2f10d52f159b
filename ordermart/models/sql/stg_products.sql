SELECT * REPLACE (
    trim(product_id, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS product_id,
    trim(product_category_name, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS product_category_name
)
FROM raw_products
WHERE product_id IS NOT NULL
