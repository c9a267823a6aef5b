-- star
SELECT CAST(CAST(md5('fct_order_items' || '|' || CAST(length(CAST(order_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_id AS VARCHAR) || '|' || CAST(length(CAST(order_item_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_item_id AS VARCHAR)) AS UUID) AS VARCHAR) AS order_item_id,
       CAST(CAST(md5('fct_order' || '|' || CAST(length(CAST(order_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_id AS VARCHAR)) AS UUID) AS VARCHAR) AS order_id,
       CAST(CAST(md5('dim_product' || '|' || CAST(length(CAST(product_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(product_id AS VARCHAR)) AS UUID) AS VARCHAR) AS product_id,
       CAST(CAST(md5('dim_seller' || '|' || CAST(length(CAST(seller_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(seller_id AS VARCHAR)) AS UUID) AS VARCHAR) AS seller_id,
       CAST(strftime(CAST(shipping_limit_date AS DATE), '%Y%m%d') AS INTEGER) AS shipping_limit_date_id,
       price, freight_value, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM f_items
