-- star
, reasons AS (
    SELECT 'fct_order' AS table_name,
           CASE WHEN o.customer_id NOT IN (SELECT customer_id FROM s_customers) THEN 'unknown customer'
                WHEN o.order_status NOT IN ('created', 'approved', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable') THEN 'unknown status'
                WHEN NOT (coalesce(CAST(o.order_purchase_timestamp AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
                      AND coalesce(CAST(o.order_approved_at AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
                      AND coalesce(CAST(o.order_delivered_carrier_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
                      AND coalesce(CAST(o.order_delivered_customer_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
                      AND coalesce(CAST(o.order_estimated_delivery_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true))
                     THEN 'date outside calendar' END AS reason
    FROM s_orders o
    UNION ALL
    SELECT 'fct_order_items',
           CASE WHEN i.order_id NOT IN (SELECT order_id FROM f_order) THEN 'unknown order'
                WHEN i.product_id NOT IN (SELECT product_id FROM s_products) THEN 'unknown product'
                WHEN i.seller_id NOT IN (SELECT seller_id FROM s_sellers) THEN 'unknown seller'
                WHEN NOT coalesce(CAST(i.shipping_limit_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
                     THEN 'date outside calendar' END
    FROM s_items i
    UNION ALL
    SELECT 'fct_order_payments', CASE WHEN p.order_id NOT IN (SELECT order_id FROM f_order) THEN 'unknown order' END
    FROM s_payments p
    UNION ALL
    SELECT 'fct_order_reviews',
           CASE WHEN r.order_id NOT IN (SELECT order_id FROM f_order) THEN 'unknown order'
                WHEN NOT coalesce(CAST(r.review_creation_date AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31', true)
                     THEN 'date outside calendar' END
    FROM s_reviews r
)
SELECT table_name, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY table_name, reason
