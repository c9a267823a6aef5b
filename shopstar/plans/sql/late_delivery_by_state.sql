-- star
SELECT customer_state AS state,
       count(*) AS delivered_orders,
       count(*) FILTER (WHERE delivered_day > estimated_day) AS late_orders,
       CAST(count(*) FILTER (WHERE delivered_day > estimated_day) AS DOUBLE) / count(*) AS late_share
FROM f_order
WHERE order_status = 'delivered' AND delivered_day IS NOT NULL AND estimated_day IS NOT NULL
GROUP BY customer_state
