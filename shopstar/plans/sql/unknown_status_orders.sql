-- star
, bad AS (
    SELECT DISTINCT order_id, order_status FROM s_orders
    WHERE order_status NOT IN ('created', 'approved', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
)
SELECT b.order_id, b.order_status,
       (SELECT count(*) FROM order_items i WHERE i.order_id = b.order_id) AS items,
       (SELECT count(*) FROM order_payments p WHERE p.order_id = b.order_id) AS payments,
       (SELECT count(*) FROM order_reviews r WHERE r.order_id = b.order_id) AS reviews
FROM bad b
