WITH
s_translation AS (
    SELECT product_category_name, product_category_name_english
    FROM product_category_name_translation
    WHERE NOT coalesce(length(product_category_name) > 255, false)
      AND NOT coalesce(length(product_category_name_english) > 255, false)
),
s_geolocation AS (
    SELECT CAST(geolocation_zip_code_prefix AS VARCHAR) AS geolocation_zip_code_prefix,
           CAST(geolocation_lat AS DECIMAL(15, 10)) AS geolocation_lat,
           CAST(geolocation_lng AS DECIMAL(15, 10)) AS geolocation_lng,
           geolocation_city, geolocation_state
    FROM geolocation
    WHERE NOT coalesce(length(CAST(geolocation_zip_code_prefix AS VARCHAR)) > 20, false)
      AND NOT coalesce(length(geolocation_city) > 100, false)
      AND NOT coalesce(length(geolocation_state) > 100, false)
),
s_customers AS (
    SELECT customer_id, customer_unique_id,
           CAST(customer_zip_code_prefix AS VARCHAR) AS customer_zip_code_prefix,
           customer_city, customer_state
    FROM customers
    WHERE customer_unique_id IS NOT NULL
      AND NOT coalesce(length(customer_id) > 100, false)
      AND NOT coalesce(length(customer_unique_id) > 100, false)
      AND NOT coalesce(length(CAST(customer_zip_code_prefix AS VARCHAR)) > 20, false)
      AND NOT coalesce(length(customer_city) > 100, false)
      AND NOT coalesce(length(customer_state) > 100, false)
),
s_sellers AS (
    SELECT seller_id, CAST(seller_zip_code_prefix AS VARCHAR) AS seller_zip_code_prefix, seller_city, seller_state
    FROM sellers
    WHERE NOT coalesce(length(seller_id) > 100, false)
      AND NOT coalesce(length(CAST(seller_zip_code_prefix AS VARCHAR)) > 20, false)
      AND NOT coalesce(length(seller_city) > 100, false)
      AND NOT coalesce(length(seller_state) > 100, false)
),
s_products AS (
    SELECT product_id, product_category_name,
           CAST(round_even(product_name_length, 0) AS INTEGER) AS product_name_length,
           CAST(round_even(product_description_length, 0) AS INTEGER) AS product_description_length,
           CAST(round_even(product_photos_qty, 0) AS INTEGER) AS product_photos_qty,
           CAST(round_even(product_weight_g, 0) AS INTEGER) AS product_weight_g,
           CAST(round_even(product_length_cm, 0) AS INTEGER) AS product_length_cm,
           CAST(round_even(product_height_cm, 0) AS INTEGER) AS product_height_cm,
           CAST(round_even(product_width_cm, 0) AS INTEGER) AS product_width_cm
    FROM products
    WHERE NOT coalesce(length(product_id) > 100, false)
      AND NOT coalesce(length(product_category_name) > 255, false)
      AND NOT coalesce(abs(round_even(product_name_length, 0)) > 2147483647, false)
      AND NOT coalesce(abs(round_even(product_description_length, 0)) > 2147483647, false)
      AND NOT coalesce(abs(round_even(product_photos_qty, 0)) > 2147483647, false)
      AND NOT coalesce(abs(round_even(product_weight_g, 0)) > 2147483647, false)
      AND NOT coalesce(abs(round_even(product_length_cm, 0)) > 2147483647, false)
      AND NOT coalesce(abs(round_even(product_height_cm, 0)) > 2147483647, false)
      AND NOT coalesce(abs(round_even(product_width_cm, 0)) > 2147483647, false)
),
s_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_status IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      AND NOT coalesce(length(order_id) > 50, false)
      AND NOT coalesce(length(order_status) > 50, false)
      AND NOT coalesce(length(customer_id) > 100, false)
),
s_payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
           CAST(payment_value AS DECIMAL(10, 2)) AS payment_value
    FROM order_payments
    WHERE payment_type IS NOT NULL AND payment_value IS NOT NULL
      AND abs(round(payment_value, 2)) < 100000000
      AND NOT coalesce(length(order_id) > 50, false)
      AND NOT coalesce(length(payment_type) > 50, false)
),
ranked_items AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY shipping_limit_date ASC NULLS LAST, product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST,
                 price ASC NULLS FIRST, freight_value ASC NULLS FIRST
    ) AS rn
    FROM order_items
),
s_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           CAST(price AS DECIMAL(10, 2)) AS price, CAST(freight_value AS DECIMAL(10, 2)) AS freight_value
    FROM ranked_items
    WHERE rn = 1
      AND product_id IN (SELECT product_id FROM products)
      AND seller_id IS NOT NULL AND price IS NOT NULL
      AND abs(round(price, 2)) < 100000000
      AND NOT coalesce(abs(round(freight_value, 2)) >= 100000000, false)
      AND NOT coalesce(length(order_id) > 50, false)
      AND NOT coalesce(length(product_id) > 100, false)
      AND NOT coalesce(length(seller_id) > 100, false)
),
ranked_reviews AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY review_creation_date ASC NULLS LAST, order_id ASC NULLS FIRST, review_score ASC NULLS FIRST,
                 review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST
    ) AS rn
    FROM order_reviews
),
s_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date
    FROM ranked_reviews
    WHERE rn = 1
      AND NOT coalesce(length(review_id) > 100, false)
      AND NOT coalesce(length(order_id) > 50, false)
      AND NOT coalesce(length(review_comment_title) > 255, false)
),
d_product AS (
    SELECT p.*, t.product_category_name_english AS category
    FROM s_products p LEFT JOIN s_translation t ON p.product_category_name = t.product_category_name
),
f_order AS (
    SELECT o.*, c.customer_unique_id, c.customer_state,
           CAST(o.order_purchase_timestamp AS DATE) AS purchase_day,
           CAST(o.order_delivered_customer_date AS DATE) AS delivered_day,
           CAST(o.order_estimated_delivery_date AS DATE) AS estimated_day
    FROM s_orders o JOIN s_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status IN ('created', 'approved', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
      AND coalesce(CAST(o.order_purchase_timestamp AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
      AND coalesce(CAST(o.order_approved_at AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
      AND coalesce(CAST(o.order_delivered_carrier_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
      AND coalesce(CAST(o.order_delivered_customer_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
      AND coalesce(CAST(o.order_estimated_delivery_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
),
f_items AS (
    SELECT i.*
    FROM s_items i
    JOIN f_order o ON i.order_id = o.order_id
    JOIN s_products p ON i.product_id = p.product_id
    JOIN s_sellers s ON i.seller_id = s.seller_id
    WHERE coalesce(CAST(i.shipping_limit_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
),
f_payments AS (
    SELECT p.* FROM s_payments p WHERE p.order_id IN (SELECT order_id FROM f_order)
),
f_reviews AS (
    SELECT r.* FROM s_reviews r
    WHERE r.order_id IN (SELECT order_id FROM f_order)
      AND coalesce(CAST(r.review_creation_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
)
