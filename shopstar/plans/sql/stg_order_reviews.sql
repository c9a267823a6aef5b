-- star
SELECT CAST(CAST(md5('stg_order_reviews' || '|' || CAST(length(CAST(review_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(review_id AS VARCHAR)) AS UUID) AS VARCHAR) AS id, review_id, order_id, review_score, review_comment_title,
       review_comment_message, review_creation_date, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_reviews
