-- star
, refused AS (
    SELECT 'stg_category_translation' AS table_name,
           concat_ws('; ',
                     CASE WHEN length(product_category_name) > 255 THEN 'product_category_name over 255 characters' END,
                     CASE WHEN length(product_category_name_english) > 255 THEN 'product_category_name_english over 255 characters' END) AS reason
    FROM product_category_name_translation
    UNION ALL
    SELECT 'stg_geolocation' AS table_name,
           concat_ws('; ',
                     CASE WHEN length(CAST(geolocation_zip_code_prefix AS VARCHAR)) > 20 THEN 'geolocation_zip_code_prefix over 20 characters' END,
                     CASE WHEN length(geolocation_city) > 100 THEN 'geolocation_city over 100 characters' END,
                     CASE WHEN length(geolocation_state) > 100 THEN 'geolocation_state over 100 characters' END) AS reason
    FROM geolocation
    UNION ALL
    SELECT 'stg_customers' AS table_name,
           concat_ws('; ',
                     CASE WHEN customer_unique_id IS NULL THEN 'missing customer_unique_id' END,
                     CASE WHEN length(customer_id) > 100 THEN 'customer_id over 100 characters' END,
                     CASE WHEN length(customer_unique_id) > 100 THEN 'customer_unique_id over 100 characters' END,
                     CASE WHEN length(CAST(customer_zip_code_prefix AS VARCHAR)) > 20 THEN 'customer_zip_code_prefix over 20 characters' END,
                     CASE WHEN length(customer_city) > 100 THEN 'customer_city over 100 characters' END,
                     CASE WHEN length(customer_state) > 100 THEN 'customer_state over 100 characters' END) AS reason
    FROM customers
    UNION ALL
    SELECT 'stg_orders' AS table_name,
           concat_ws('; ',
                     CASE WHEN customer_id IS NULL THEN 'missing customer_id' END,
                     CASE WHEN order_status IS NULL THEN 'missing order_status' END,
                     CASE WHEN order_purchase_timestamp IS NULL THEN 'missing order_purchase_timestamp' END,
                     CASE WHEN length(order_id) > 50 THEN 'order_id over 50 characters' END,
                     CASE WHEN length(order_status) > 50 THEN 'order_status over 50 characters' END,
                     CASE WHEN length(customer_id) > 100 THEN 'customer_id over 100 characters' END) AS reason
    FROM (SELECT DISTINCT * FROM shop_orders)
    UNION ALL
    SELECT 'stg_products' AS table_name,
           concat_ws('; ',
                     CASE WHEN length(product_id) > 100 THEN 'product_id over 100 characters' END,
                     CASE WHEN length(product_category_name) > 255 THEN 'product_category_name over 255 characters' END,
                     CASE WHEN product_name_length IS NOT NULL AND abs(round_even(product_name_length, 0)) > 2147483647 THEN 'product_name_length beyond int range' END,
                     CASE WHEN product_description_length IS NOT NULL AND abs(round_even(product_description_length, 0)) > 2147483647 THEN 'product_description_length beyond int range' END,
                     CASE WHEN product_photos_qty IS NOT NULL AND abs(round_even(product_photos_qty, 0)) > 2147483647 THEN 'product_photos_qty beyond int range' END,
                     CASE WHEN product_weight_g IS NOT NULL AND abs(round_even(product_weight_g, 0)) > 2147483647 THEN 'product_weight_g beyond int range' END,
                     CASE WHEN product_length_cm IS NOT NULL AND abs(round_even(product_length_cm, 0)) > 2147483647 THEN 'product_length_cm beyond int range' END,
                     CASE WHEN product_height_cm IS NOT NULL AND abs(round_even(product_height_cm, 0)) > 2147483647 THEN 'product_height_cm beyond int range' END,
                     CASE WHEN product_width_cm IS NOT NULL AND abs(round_even(product_width_cm, 0)) > 2147483647 THEN 'product_width_cm beyond int range' END) AS reason
    FROM products
    UNION ALL
    SELECT 'stg_sellers' AS table_name,
           concat_ws('; ',
                     CASE WHEN length(seller_id) > 100 THEN 'seller_id over 100 characters' END,
                     CASE WHEN length(CAST(seller_zip_code_prefix AS VARCHAR)) > 20 THEN 'seller_zip_code_prefix over 20 characters' END,
                     CASE WHEN length(seller_city) > 100 THEN 'seller_city over 100 characters' END,
                     CASE WHEN length(seller_state) > 100 THEN 'seller_state over 100 characters' END) AS reason
    FROM sellers
    UNION ALL
    SELECT 'stg_order_payments' AS table_name,
           concat_ws('; ',
                     CASE WHEN payment_type IS NULL THEN 'missing payment_type' END,
                     CASE WHEN payment_value IS NULL THEN 'missing payment_value' END,
                     CASE WHEN length(order_id) > 50 THEN 'order_id over 50 characters' END,
                     CASE WHEN length(payment_type) > 50 THEN 'payment_type over 50 characters' END,
                     CASE WHEN payment_value IS NOT NULL AND abs(round(payment_value, 2)) >= 100000000 THEN 'payment_value beyond decimal(10,2)' END) AS reason
    FROM (SELECT DISTINCT * FROM order_payments)
    UNION ALL
    SELECT 'stg_order_items' AS table_name,
           concat_ws('; ',
                     CASE WHEN seller_id IS NULL THEN 'missing seller_id' END,
                     CASE WHEN price IS NULL THEN 'missing price' END,
                     CASE WHEN length(order_id) > 50 THEN 'order_id over 50 characters' END,
                     CASE WHEN length(product_id) > 100 THEN 'product_id over 100 characters' END,
                     CASE WHEN length(seller_id) > 100 THEN 'seller_id over 100 characters' END,
                     CASE WHEN price IS NOT NULL AND abs(round(price, 2)) >= 100000000 THEN 'price beyond decimal(10,2)' END,
                     CASE WHEN freight_value IS NOT NULL AND abs(round(freight_value, 2)) >= 100000000 THEN 'freight_value beyond decimal(10,2)' END) AS reason
    FROM (SELECT * FROM ranked_items WHERE rn = 1 AND product_id IN (SELECT product_id FROM products))
    UNION ALL
    SELECT 'stg_order_reviews' AS table_name,
           concat_ws('; ',
                     CASE WHEN length(review_id) > 100 THEN 'review_id over 100 characters' END,
                     CASE WHEN length(order_id) > 50 THEN 'order_id over 50 characters' END,
                     CASE WHEN length(review_comment_title) > 255 THEN 'review_comment_title over 255 characters' END) AS reason
    FROM (SELECT * FROM ranked_reviews WHERE rn = 1)
)
SELECT table_name, reason, count(*) AS rows FROM refused WHERE reason <> '' GROUP BY table_name, reason
