WITH v AS (
    SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE length(CAST(geolocation_zip_code_prefix AS VARCHAR)) > 20) AS violations FROM geolocation
    UNION ALL SELECT 'geolocation', 'geolocation_city', count(*) FILTER (WHERE length(geolocation_city) > 100) FROM geolocation
    UNION ALL SELECT 'geolocation', 'geolocation_state', count(*) FILTER (WHERE length(geolocation_state) > 100) FROM geolocation
    UNION ALL SELECT 'product_category_name_translation', 'product_category_name', count(*) FILTER (WHERE length(product_category_name) > 255) FROM product_category_name_translation
    UNION ALL SELECT 'product_category_name_translation', 'product_category_name_english', count(*) FILTER (WHERE length(product_category_name_english) > 255) FROM product_category_name_translation
    UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 100) FROM customers
    UNION ALL SELECT 'customers', 'customer_unique_id', count(*) FILTER (WHERE length(customer_unique_id) > 100) FROM customers
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', count(*) FILTER (WHERE length(CAST(customer_zip_code_prefix AS VARCHAR)) > 20) FROM customers
    UNION ALL SELECT 'customers', 'customer_city', count(*) FILTER (WHERE length(customer_city) > 100) FROM customers
    UNION ALL SELECT 'customers', 'customer_state', count(*) FILTER (WHERE length(customer_state) > 100) FROM customers
    UNION ALL SELECT 'sellers', 'seller_id', count(*) FILTER (WHERE length(seller_id) > 100) FROM sellers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', count(*) FILTER (WHERE length(CAST(seller_zip_code_prefix AS VARCHAR)) > 20) FROM sellers
    UNION ALL SELECT 'sellers', 'seller_city', count(*) FILTER (WHERE length(seller_city) > 100) FROM sellers
    UNION ALL SELECT 'sellers', 'seller_state', count(*) FILTER (WHERE length(seller_state) > 100) FROM sellers
    UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE length(product_id) > 100) FROM products
    UNION ALL SELECT 'products', 'product_category_name', count(*) FILTER (WHERE length(product_category_name) > 255) FROM products
    UNION ALL SELECT 'shop_orders', 'order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_status', count(*) FILTER (WHERE length(order_status) > 50) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 100) FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE length(product_id) > 100) FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', count(*) FILTER (WHERE length(seller_id) > 100) FROM order_items
    UNION ALL SELECT 'order_items', 'price', count(*) FILTER (WHERE abs(round(price, 2)) >= 100000000) FROM order_items
    UNION ALL SELECT 'order_items', 'freight_value', count(*) FILTER (WHERE abs(round(freight_value, 2)) >= 100000000) FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_type', count(*) FILTER (WHERE length(payment_type) > 50) FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_value', count(*) FILTER (WHERE abs(round(payment_value, 2)) >= 100000000) FROM order_payments
    UNION ALL SELECT 'order_reviews', 'review_id', count(*) FILTER (WHERE length(review_id) > 100) FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'order_id', count(*) FILTER (WHERE length(order_id) > 50) FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'review_comment_title', count(*) FILTER (WHERE length(review_comment_title) > 255) FROM order_reviews
)
SELECT table_name, column_name, violations FROM v WHERE violations > 0
