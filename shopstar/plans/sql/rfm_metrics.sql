-- star
, pay AS (SELECT order_id, sum(payment_value) AS v FROM f_payments GROUP BY order_id)
SELECT o.customer_unique_id,
       CAST(datediff('day', max(o.purchase_day), DATE '2024-01-01') AS INTEGER) AS recency_days,
       count(*) AS frequency,
       CAST(coalesce(sum(pay.v), 0) AS DECIMAL(20, 2)) AS monetary
FROM f_order o LEFT JOIN pay ON o.order_id = pay.order_id
WHERE o.purchase_day IS NOT NULL
GROUP BY o.customer_unique_id
