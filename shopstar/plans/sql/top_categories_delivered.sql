-- star
SELECT p.category,
       count(DISTINCT i.order_id) AS total_orders,
       CAST(round(sum(i.price), 2) AS DECIMAL(20, 2)) AS total_revenue
FROM f_items i
JOIN f_order o ON i.order_id = o.order_id
JOIN d_product p ON i.product_id = p.product_id
WHERE o.order_status = 'delivered'
GROUP BY p.category
ORDER BY total_revenue DESC, p.category ASC NULLS LAST
LIMIT 10
