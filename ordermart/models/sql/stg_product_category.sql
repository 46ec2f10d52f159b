SELECT
    trim(string_field_0, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS product_category_name,
    trim(string_field_1, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS product_category_name_english
FROM raw_product_category
WHERE string_field_0 IS NOT NULL AND string_field_1 IS NOT NULL
