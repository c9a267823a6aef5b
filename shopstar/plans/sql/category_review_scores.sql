-- star
, oc AS (
    SELECT DISTINCT i.order_id, p.category FROM f_items i JOIN d_product p ON i.product_id = p.product_id
)
SELECT oc.category,
       count(*) AS reviews,
       avg(r.review_score) AS avg_score,
       CAST(count(*) FILTER (WHERE r.review_score IN (1, 2)) AS DOUBLE) / nullif(count(r.review_score), 0) AS low_share
FROM oc JOIN f_reviews r ON oc.order_id = r.order_id
GROUP BY oc.category
