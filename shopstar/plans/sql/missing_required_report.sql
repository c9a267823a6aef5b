SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE customer_unique_id IS NULL) AS nulls FROM customers
UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_status', count(*) FILTER (WHERE order_status IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_purchase_timestamp', count(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM shop_orders
UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'price', count(*) FILTER (WHERE price IS NULL) FROM order_items
UNION ALL SELECT 'order_payments', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_value', count(*) FILTER (WHERE payment_value IS NULL) FROM order_payments
