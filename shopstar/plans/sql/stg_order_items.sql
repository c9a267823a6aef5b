-- star
SELECT CAST(CAST(md5('stg_order_items' || '|' || CAST(length(CAST(order_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_id AS VARCHAR) || '|' || CAST(length(CAST(order_item_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_item_id AS VARCHAR)) AS UUID) AS VARCHAR) AS id, order_id, order_item_id, product_id, seller_id,
       shipping_limit_date, price, freight_value, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_items
