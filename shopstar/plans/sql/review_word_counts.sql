-- star
, words AS (
    SELECT review_id, lower(unnest(regexp_extract_all(review_comment_message, '\pL+'))) AS word
    FROM s_reviews
    WHERE review_comment_message IS NOT NULL
)
SELECT word, count(DISTINCT review_id) AS reviews, count(*) AS occurrences
FROM words
GROUP BY word
