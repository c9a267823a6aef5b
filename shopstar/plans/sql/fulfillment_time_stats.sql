-- star
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(*) AS orders,
       avg((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6) AS approval_hours,
       avg((epoch_us(order_delivered_carrier_date) - epoch_us(order_purchase_timestamp)) / 86400e6) AS carrier_days,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6) AS delivery_days
FROM s_orders
GROUP BY 1
