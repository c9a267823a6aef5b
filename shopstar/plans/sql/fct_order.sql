-- star
SELECT CAST(CAST(md5('fct_order' || '|' || CAST(length(CAST(order_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_id AS VARCHAR)) AS UUID) AS VARCHAR) AS order_id, order_id AS order_nk,
       CAST(CAST(md5('dim_customer' || '|' || CAST(length(CAST(customer_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(customer_id AS VARCHAR)) AS UUID) AS VARCHAR) AS customer_id,
       CAST(strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS purchase_date_id,
       CAST(strftime(CAST(order_approved_at AS DATE), '%Y%m%d') AS INTEGER) AS approved_date_id,
       CAST(strftime(CAST(order_delivered_carrier_date AS DATE), '%Y%m%d') AS INTEGER) AS delivered_carrier_date_id,
       CAST(strftime(CAST(order_delivered_customer_date AS DATE), '%Y%m%d') AS INTEGER) AS delivered_customer_date_id,
       CAST(strftime(CAST(order_estimated_delivery_date AS DATE), '%Y%m%d') AS INTEGER) AS estimated_delivery_date_id,
       CAST(CAST(md5('dim_order_status' || '|' || CAST(length(CAST(order_status AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_status AS VARCHAR)) AS UUID) AS VARCHAR) AS status_id,
       TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM f_order
