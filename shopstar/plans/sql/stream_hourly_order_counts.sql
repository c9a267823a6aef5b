SELECT date_trunc('hour', order_purchase_timestamp) AS window_start,
       date_trunc('hour', order_purchase_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT order_id) AS orders
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
