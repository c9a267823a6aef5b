-- star
, sales AS (
    SELECT DISTINCT o.order_id, i.seller_id, o.customer_id, o.order_purchase_timestamp AS at,
           o.order_delivered_customer_date AS arrived, o.order_estimated_delivery_date AS estimated
    FROM s_orders o JOIN s_items i ON i.order_id = o.order_id
),
persons AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp AS at
    FROM s_orders o JOIN s_customers c ON c.customer_id = o.customer_id
),
bought AS (
    SELECT a.order_id, count(b.order_id) AS person_orders
    FROM persons a LEFT JOIN persons b ON b.customer_unique_id = a.customer_unique_id AND b.at < a.at
    GROUP BY a.order_id
),
sold AS (
    SELECT a.order_id, a.seller_id, count(b.order_id) AS seller_orders,
           count(b.order_id) FILTER (b.arrived < a.at) AS seller_delivered,
           count(b.order_id) FILTER (b.arrived < a.at AND CAST(b.arrived AS DATE) > CAST(b.estimated AS DATE)) AS seller_late
    FROM sales a LEFT JOIN sales b ON b.seller_id = a.seller_id AND b.at < a.at
    GROUP BY a.order_id, a.seller_id
),
scored AS (
    SELECT a.order_id, a.seller_id, avg(r.review_score) AS seller_score
    FROM sales a
    JOIN sales b ON b.seller_id = a.seller_id AND b.at < a.at
    JOIN s_reviews r ON r.order_id = b.order_id AND r.review_creation_date < a.at
    GROUP BY a.order_id, a.seller_id
)
SELECT s.order_id, s.seller_id, coalesce(b.person_orders, 0) AS person_orders,
       s.seller_orders, s.seller_delivered, s.seller_late, r.seller_score
FROM sold s
LEFT JOIN bought b ON b.order_id = s.order_id
LEFT JOIN scored r ON r.order_id = s.order_id AND r.seller_id = s.seller_id
