WITH rows AS (
    SELECT 'geolocation' AS table_name, CAST(geolocation_zip_code_prefix AS VARCHAR) AS key_value, md5(CAST(g AS VARCHAR)) AS r FROM geolocation g
    UNION ALL SELECT 'product_category_name_translation', product_category_name, md5(CAST(t AS VARCHAR)) FROM product_category_name_translation t
    UNION ALL SELECT 'customers', customer_id, md5(CAST(c AS VARCHAR)) FROM customers c
    UNION ALL SELECT 'sellers', seller_id, md5(CAST(s AS VARCHAR)) FROM sellers s
    UNION ALL SELECT 'products', product_id, md5(CAST(p AS VARCHAR)) FROM products p
    UNION ALL SELECT 'shop_orders', order_id, md5(CAST(o AS VARCHAR)) FROM shop_orders o
    UNION ALL SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), md5(CAST(i AS VARCHAR)) FROM order_items i
    UNION ALL SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), md5(CAST(p AS VARCHAR)) FROM order_payments p
    UNION ALL SELECT 'order_reviews', review_id || '|' || order_id, md5(CAST(r AS VARCHAR)) FROM order_reviews r
)
SELECT table_name, key_value, count(*) AS copies, count(DISTINCT r) AS distinct_rows
FROM rows
GROUP BY table_name, key_value
HAVING count(*) > 1
