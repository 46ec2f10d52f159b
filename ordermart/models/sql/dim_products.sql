SELECT
    md5(product_id) AS product_pk,
    product_id, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    ifnull(product_category_name, 'unknown') AS product_category_name_pt,
    ifnull(product_category_name_english, product_category_name_pt) AS product_category_name_en
FROM stg_products LEFT JOIN stg_product_category USING (product_category_name)
