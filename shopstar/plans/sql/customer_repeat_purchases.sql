-- star
, spend AS (SELECT order_id, sum(price) AS s FROM f_items GROUP BY order_id)
SELECT o.customer_unique_id,
       count(*) AS orders,
       min(o.purchase_day) AS first_purchase,
       max(o.purchase_day) AS last_purchase,
       CAST(coalesce(sum(spend.s), 0) AS DECIMAL(20, 2)) AS spend
FROM f_order o LEFT JOIN spend ON o.order_id = spend.order_id
GROUP BY o.customer_unique_id
