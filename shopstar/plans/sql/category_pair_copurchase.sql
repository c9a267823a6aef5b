-- star
, oc AS (
    SELECT DISTINCT i.order_id, p.category
    FROM f_items i JOIN d_product p ON i.product_id = p.product_id
    WHERE p.category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2
