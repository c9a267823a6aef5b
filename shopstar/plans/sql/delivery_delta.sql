-- star
SELECT order_id AS order_nk,
       CAST(datediff('day', estimated_day, delivered_day) AS INTEGER) AS delivery_delta_days
FROM f_order
