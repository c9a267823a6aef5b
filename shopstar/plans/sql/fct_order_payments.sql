-- star
SELECT CAST(CAST(md5('fct_order_payments' || '|' || CAST(length(CAST(order_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_id AS VARCHAR) || '|' || CAST(length(CAST(payment_sequential AS VARCHAR)) AS VARCHAR) || ':' || CAST(payment_sequential AS VARCHAR)) AS UUID) AS VARCHAR) AS payment_id,
       CAST(CAST(md5('fct_order' || '|' || CAST(length(CAST(order_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_id AS VARCHAR)) AS UUID) AS VARCHAR) AS order_id,
       payment_sequential, payment_type, payment_installments, payment_value, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM f_payments
