SELECT product_pk, min(product_id) AS product_id, min(product_category_name_en) AS category FROM dim_products GROUP BY 1
