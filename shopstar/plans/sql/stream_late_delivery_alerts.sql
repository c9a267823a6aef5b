SELECT DISTINCT order_id,
       CAST(datediff('day', order_estimated_delivery_date, CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late
FROM shop_orders
WHERE CAST(order_delivered_customer_date AS DATE) > order_estimated_delivery_date
