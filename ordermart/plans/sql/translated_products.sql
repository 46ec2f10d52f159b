SELECT product_category_name, product_id, product_category_name_english
FROM stg_products LEFT JOIN stg_product_category USING (product_category_name)
