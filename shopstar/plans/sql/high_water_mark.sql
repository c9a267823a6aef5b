-- star
SELECT max(order_purchase_timestamp) AS mark FROM s_orders
