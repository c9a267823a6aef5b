-- star
SELECT i.order_id AS order_nk, o.order_status AS status_code, o.purchase_day, o.delivered_day,
       o.customer_unique_id, o.customer_state, i.product_id AS product_nk, p.category,
       i.seller_id AS seller_nk, s.seller_state, i.price, i.freight_value,
       CAST(coalesce(pay.paid, 0) AS DECIMAL(20, 2)) AS order_paid, r.score AS order_review_score
FROM f_items i
JOIN f_order o ON i.order_id = o.order_id
JOIN d_product p ON i.product_id = p.product_id
JOIN s_sellers s ON i.seller_id = s.seller_id
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM f_payments GROUP BY 1) pay ON pay.order_id = i.order_id
LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM f_reviews GROUP BY 1) r ON r.order_id = i.order_id
