WITH new_orders AS (
    SELECT * FROM shop_orders WHERE order_purchase_timestamp > TIMESTAMP '2023-06-01 00:00:00'
),
ids AS (SELECT DISTINCT order_id FROM new_orders)
SELECT 'shop_orders' AS table_name, order_id, count(*) AS rows FROM new_orders GROUP BY order_id
UNION ALL
SELECT 'order_items', order_id, count(*) FROM order_items WHERE order_id IN (SELECT order_id FROM ids) GROUP BY order_id
UNION ALL
SELECT 'order_payments', order_id, count(*) FROM order_payments WHERE order_id IN (SELECT order_id FROM ids) GROUP BY order_id
UNION ALL
SELECT 'order_reviews', order_id, count(*) FROM order_reviews WHERE order_id IN (SELECT order_id FROM ids) GROUP BY order_id
