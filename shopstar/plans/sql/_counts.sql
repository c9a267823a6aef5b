, n AS (
    SELECT 'stg_category_translation' AS t, (SELECT count(*) FROM product_category_name_translation) AS total,
           (SELECT count(*) FROM product_category_name_translation) AS kept, 0 AS unknown, (SELECT count(*) FROM s_translation) AS staged
    UNION ALL SELECT 'stg_geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM geolocation), 0, (SELECT count(*) FROM s_geolocation)
    UNION ALL SELECT 'stg_customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM customers), 0, (SELECT count(*) FROM s_customers)
    UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)), 0, (SELECT count(*) FROM s_orders)
    UNION ALL SELECT 'stg_products', (SELECT count(*) FROM products), (SELECT count(*) FROM products), 0, (SELECT count(*) FROM s_products)
    UNION ALL SELECT 'stg_sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM sellers), 0, (SELECT count(*) FROM s_sellers)
    UNION ALL SELECT 'stg_order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)), 0, (SELECT count(*) FROM s_payments)
    UNION ALL SELECT 'stg_order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM ranked_items WHERE rn = 1),
           (SELECT count(*) FROM ranked_items WHERE rn = 1 AND (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))),
           (SELECT count(*) FROM s_items)
    UNION ALL SELECT 'stg_order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM ranked_reviews WHERE rn = 1), 0, (SELECT count(*) FROM s_reviews)
),
star AS (
    SELECT 'dim_date' AS t, 29220 AS rows, 0 AS unresolved
    UNION ALL SELECT 'dim_order_status', 7, 0
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM s_customers), 0
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM s_products), 0
    UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM s_sellers), 0
    UNION ALL SELECT 'fct_order', (SELECT count(*) FROM f_order), (SELECT count(*) FROM s_orders) - (SELECT count(*) FROM f_order)
    UNION ALL SELECT 'fct_order_items', (SELECT count(*) FROM f_items), (SELECT count(*) FROM s_items) - (SELECT count(*) FROM f_items)
    UNION ALL SELECT 'fct_order_payments', (SELECT count(*) FROM f_payments), (SELECT count(*) FROM s_payments) - (SELECT count(*) FROM f_payments)
    UNION ALL SELECT 'fct_order_reviews', (SELECT count(*) FROM f_reviews), (SELECT count(*) FROM s_reviews) - (SELECT count(*) FROM f_reviews)
)
