SELECT 'geolocation' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE CAST(geolocation_zip_code_prefix AS VARCHAR) IN (SELECT CAST(geolocation_zip_code_prefix AS VARCHAR) FROM geolocation GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM geolocation
UNION ALL SELECT 'geolocation', 'missing_required', CAST(count(*) FILTER (WHERE false) AS BIGINT) FROM geolocation
UNION ALL SELECT 'geolocation', 'orphan', CAST(count(*) FILTER (WHERE false) AS BIGINT) FROM geolocation
UNION ALL SELECT 'geolocation', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(CAST(geolocation_zip_code_prefix AS VARCHAR)) > 20, false) OR coalesce(length(geolocation_city) > 100, false) OR coalesce(length(geolocation_state) > 100, false)) AS BIGINT) FROM geolocation
UNION ALL
SELECT 'product_category_name_translation' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE product_category_name IN (SELECT product_category_name FROM product_category_name_translation GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM product_category_name_translation
UNION ALL SELECT 'product_category_name_translation', 'missing_required', CAST(count(*) FILTER (WHERE false) AS BIGINT) FROM product_category_name_translation
UNION ALL SELECT 'product_category_name_translation', 'orphan', CAST(count(*) FILTER (WHERE false) AS BIGINT) FROM product_category_name_translation
UNION ALL SELECT 'product_category_name_translation', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(product_category_name) > 255, false) OR coalesce(length(product_category_name_english) > 255, false)) AS BIGINT) FROM product_category_name_translation
UNION ALL
SELECT 'customers' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'customers', 'missing_required', CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'orphan', CAST(count(*) FILTER (WHERE (customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL))) AS BIGINT) FROM customers
UNION ALL SELECT 'customers', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(customer_id) > 100, false) OR coalesce(length(customer_unique_id) > 100, false) OR coalesce(length(CAST(customer_zip_code_prefix AS VARCHAR)) > 20, false) OR coalesce(length(customer_city) > 100, false) OR coalesce(length(customer_state) > 100, false)) AS BIGINT) FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE seller_id IN (SELECT seller_id FROM sellers GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM sellers
UNION ALL SELECT 'sellers', 'missing_required', CAST(count(*) FILTER (WHERE false) AS BIGINT) FROM sellers
UNION ALL SELECT 'sellers', 'orphan', CAST(count(*) FILTER (WHERE (seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL))) AS BIGINT) FROM sellers
UNION ALL SELECT 'sellers', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(seller_id) > 100, false) OR coalesce(length(CAST(seller_zip_code_prefix AS VARCHAR)) > 20, false) OR coalesce(length(seller_city) > 100, false) OR coalesce(length(seller_state) > 100, false)) AS BIGINT) FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM products
UNION ALL SELECT 'products', 'missing_required', CAST(count(*) FILTER (WHERE false) AS BIGINT) FROM products
UNION ALL SELECT 'products', 'orphan', CAST(count(*) FILTER (WHERE (product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM product_category_name_translation WHERE product_category_name IS NOT NULL))) AS BIGINT) FROM products
UNION ALL SELECT 'products', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(product_id) > 100, false) OR coalesce(length(product_category_name) > 255, false)) AS BIGINT) FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE order_id IN (SELECT order_id FROM shop_orders GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders', 'missing_required', CAST(count(*) FILTER (WHERE customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'orphan', CAST(count(*) FILTER (WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(order_id) > 50, false) OR coalesce(length(order_status) > 50, false) OR coalesce(length(customer_id) > 100, false)) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE order_id || '|' || CAST(order_item_id AS VARCHAR) IN (SELECT order_id || '|' || CAST(order_item_id AS VARCHAR) FROM order_items GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM order_items
UNION ALL SELECT 'order_items', 'missing_required', CAST(count(*) FILTER (WHERE product_id IS NULL OR seller_id IS NULL OR price IS NULL) AS BIGINT) FROM order_items
UNION ALL SELECT 'order_items', 'orphan', CAST(count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) OR (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))) AS BIGINT) FROM order_items
UNION ALL SELECT 'order_items', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(order_id) > 50, false) OR coalesce(length(product_id) > 100, false) OR coalesce(length(seller_id) > 100, false) OR coalesce(abs(round(price, 2)) >= 100000000, false) OR coalesce(abs(round(freight_value, 2)) >= 100000000, false)) AS BIGINT) FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE order_id || '|' || CAST(payment_sequential AS VARCHAR) IN (SELECT order_id || '|' || CAST(payment_sequential AS VARCHAR) FROM order_payments GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM order_payments
UNION ALL SELECT 'order_payments', 'missing_required', CAST(count(*) FILTER (WHERE payment_type IS NULL OR payment_value IS NULL) AS BIGINT) FROM order_payments
UNION ALL SELECT 'order_payments', 'orphan', CAST(count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))) AS BIGINT) FROM order_payments
UNION ALL SELECT 'order_payments', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(order_id) > 50, false) OR coalesce(length(payment_type) > 50, false) OR coalesce(abs(round(payment_value, 2)) >= 100000000, false)) AS BIGINT) FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'duplicate_key' AS "check",
       CAST(count(*) FILTER (WHERE review_id || '|' || order_id IN (SELECT review_id || '|' || order_id FROM order_reviews GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations FROM order_reviews
UNION ALL SELECT 'order_reviews', 'missing_required', CAST(count(*) FILTER (WHERE false) AS BIGINT) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'orphan', CAST(count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))) AS BIGINT) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'out_of_bounds', CAST(count(*) FILTER (WHERE coalesce(length(review_id) > 100, false) OR coalesce(length(order_id) > 50, false) OR coalesce(length(review_comment_title) > 255, false)) AS BIGINT) FROM order_reviews
