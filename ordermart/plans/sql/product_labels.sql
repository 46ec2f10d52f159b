SELECT *, coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category_name_en
FROM translated_products
