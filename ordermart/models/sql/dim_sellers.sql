SELECT md5(seller_id) AS seller_pk, * FROM stg_sellers
