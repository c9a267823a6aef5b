SELECT 'customers' AS child_table, 'customer_zip_code_prefix' AS child_column, CAST(customer_zip_code_prefix AS VARCHAR) AS missing_value, count(*) AS rows
FROM customers WHERE customer_zip_code_prefix IS NOT NULL
  AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'sellers', 'seller_zip_code_prefix', CAST(seller_zip_code_prefix AS VARCHAR), count(*)
FROM sellers WHERE seller_zip_code_prefix IS NOT NULL
  AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'products', 'product_category_name', product_category_name, count(*)
FROM products WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM product_category_name_translation WHERE product_category_name IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'shop_orders', 'customer_id', customer_id, count(*)
FROM shop_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_items', 'order_id', order_id, count(*)
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_items', 'product_id', product_id, count(*)
FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_items', 'seller_id', seller_id, count(*)
FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_payments', 'order_id', order_id, count(*)
FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_reviews', 'order_id', order_id, count(*)
FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 3
