SELECT order_id, review_id, review_score, review_answer_at,
    count(DISTINCT review_id) OVER (PARTITION BY order_id) AS review_count
FROM stg_order_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_at DESC NULLS LAST, review_id DESC, review_score DESC NULLS LAST
) = 1
