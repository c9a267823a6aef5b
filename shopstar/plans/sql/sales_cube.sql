-- star
, lines AS (
    SELECT i.order_id, i.price, p.category, o.customer_state AS state, date_trunc('month', o.purchase_day) AS m,
           date_trunc('quarter', o.purchase_day) AS q, date_trunc('year', o.purchase_day) AS y
    FROM f_items i
    JOIN f_order o ON i.order_id = o.order_id
    JOIN d_product p ON i.product_id = p.product_id
    WHERE o.order_status = 'delivered'
)
SELECT CASE WHEN grouping(m) = 0 THEN 'month' WHEN grouping(q) = 0 THEN 'quarter'
            WHEN grouping(y) = 0 THEN 'year' ELSE 'all' END AS period_level,
       CAST(coalesce(m, q, y) AS DATE) AS period_start,
       grouping(category) = 1 AS all_categories, category,
       grouping(state) = 1 AS all_states, state,
       count(DISTINCT order_id) AS orders, count(*) AS items, CAST(sum(price) AS DECIMAL(20, 2)) AS revenue
FROM lines
GROUP BY GROUPING SETS ((m), (q), (y), ()), CUBE (category, state)
HAVING count(*) > 0
