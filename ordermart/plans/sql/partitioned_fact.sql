SELECT *, md5(ifnull(seller_id, '_null_')) AS seller_pk FROM fct_order
