SELECT
    review_id, order_id, review_score,
    ifnull(review_comment_title, 'No_comment_title') AS review_comment_title,
    ifnull(review_comment_message, 'No_comment_message') AS review_comment_message,
    times[1] AS review_creation_at,
    times[2] AS review_answer_at
FROM (
    SELECT *, list_transform([review_creation_date, review_answer_timestamp], lambda t: CASE
        WHEN NOT regexp_full_match(t, ' *\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)? *')
            THEN NULL
        WHEN regexp_matches(t, ':.*[Z+-]') THEN try_cast(trim(t) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        ELSE try_cast(trim(t) AS TIMESTAMP) END) AS times
    FROM raw_order_reviews
)
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
