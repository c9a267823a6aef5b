-- star
SELECT CAST(CAST(md5('stg_orders' || '|' || CAST(length(CAST(order_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_id AS VARCHAR)) AS UUID) AS VARCHAR) AS id, order_id, customer_id, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_orders
