-- star counts
SELECT 'landing' AS layer, 'geolocation' AS table_name, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS rows
UNION ALL SELECT 'landing', 'product_category_name_translation', (SELECT count(*) FROM product_category_name_translation)
UNION ALL SELECT 'landing', 'customers', (SELECT count(*) FROM customers)
UNION ALL SELECT 'landing', 'sellers', (SELECT count(*) FROM sellers)
UNION ALL SELECT 'landing', 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'landing', 'shop_orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'landing', 'order_items', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'landing', 'order_payments', (SELECT count(*) FROM order_payments)
UNION ALL SELECT 'landing', 'order_reviews', (SELECT count(*) FROM order_reviews)
UNION ALL SELECT 'staging', t, staged FROM n
UNION ALL SELECT 'star', t, rows FROM star
