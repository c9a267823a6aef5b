-- star
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, order_status, count(*) AS orders
FROM s_orders
GROUP BY 1, 2
