WITH d AS (
    SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, order_id AS key_value, CAST(order_purchase_timestamp AS DATE) AS day FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_approved_at', order_id, CAST(order_approved_at AS DATE) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_delivered_carrier_date', order_id, CAST(order_delivered_carrier_date AS DATE) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_delivered_customer_date', order_id, CAST(order_delivered_customer_date AS DATE) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_estimated_delivery_date', order_id, CAST(order_estimated_delivery_date AS DATE) FROM shop_orders
    UNION ALL SELECT 'order_items', 'shipping_limit_date', order_id || '|' || CAST(order_item_id AS VARCHAR), CAST(shipping_limit_date AS DATE) FROM order_items
    UNION ALL SELECT 'order_reviews', 'review_creation_date', review_id || '|' || order_id, CAST(review_creation_date AS DATE) FROM order_reviews
)
SELECT DISTINCT table_name, column_name, key_value, day
FROM d
WHERE day IS NOT NULL AND (day < DATE '1998-01-01' OR day > DATE '2077-12-31')
