-- star
SELECT o.order_id AS order_nk, o.order_status AS status_code,
       coalesce(i.n, 0) AS items, CAST(coalesce(i.revenue, 0) AS DECIMAL(20, 2)) AS revenue,
       coalesce(p.n, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(20, 2)) AS paid,
       coalesce(r.n, 0) AS reviews
FROM f_order o
LEFT JOIN (SELECT order_id, count(*) AS n, sum(price) AS revenue FROM f_items GROUP BY order_id) i USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n, sum(payment_value) AS paid FROM f_payments GROUP BY order_id) p USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n FROM f_reviews GROUP BY order_id) r USING (order_id)
