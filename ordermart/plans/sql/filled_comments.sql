SELECT
    review_id,
    ifnull(review_comment_title, 'No_comment_title') AS review_comment_title,
    ifnull(review_comment_message, 'No_comment_message') AS review_comment_message
FROM raw_order_reviews
