SELECT review_id, order_id, review_score,
    CASE WHEN review_score IS NULL THEN 'missing' WHEN review_score IN (1, 2, 3, 4, 5) THEN 'valid'
        ELSE 'out_of_range' END AS score_status
FROM stg_order_reviews
