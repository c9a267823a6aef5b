-- star
, so AS (
    SELECT seller_id, order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f
    FROM f_items GROUP BY seller_id, order_id
),
rv AS (
    SELECT order_id, sum(review_score) AS s, count(review_score) AS c FROM f_reviews GROUP BY order_id
)
SELECT so.seller_id AS seller_nk,
       count(*) AS orders,
       CAST(sum(so.n) AS BIGINT) AS items,
       CAST(sum(so.p) AS DECIMAL(20, 2)) AS revenue,
       CAST(sum(so.f) AS DECIMAL(20, 2)) AS freight,
       CAST(sum(rv.s) AS DOUBLE) / nullif(sum(rv.c), 0) AS avg_review_score,
       CAST(count(*) FILTER (WHERE o.delivered_day > o.estimated_day) AS BIGINT) AS late_orders
FROM so
JOIN f_order o ON so.order_id = o.order_id
LEFT JOIN rv ON so.order_id = rv.order_id
GROUP BY so.seller_id
