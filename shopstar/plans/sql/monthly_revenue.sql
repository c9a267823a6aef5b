-- star
SELECT CAST(date_trunc('month', o.purchase_day) AS DATE) AS month,
       count(DISTINCT i.order_id) AS orders,
       count(*) AS items,
       CAST(sum(i.price) AS DECIMAL(20, 2)) AS revenue,
       CAST(sum(i.freight_value) AS DECIMAL(20, 2)) AS freight
FROM f_items i JOIN f_order o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
