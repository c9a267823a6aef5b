-- star
SELECT CAST(CAST(md5('fct_order_reviews' || '|' || CAST(length(CAST(review_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(review_id AS VARCHAR)) AS UUID) AS VARCHAR) AS review_id,
       CAST(CAST(md5('fct_order' || '|' || CAST(length(CAST(order_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_id AS VARCHAR)) AS UUID) AS VARCHAR) AS order_id,
       review_score, review_comment_title, review_comment_message,
       CAST(strftime(CAST(review_creation_date AS DATE), '%Y%m%d') AS INTEGER) AS review_date_id, CAST(NULL AS INTEGER) AS answer_date_id,
       TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM f_reviews
