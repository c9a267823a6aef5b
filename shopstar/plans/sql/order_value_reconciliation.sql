-- star
, it AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS t FROM s_items GROUP BY order_id),
pt AS (SELECT order_id, sum(payment_value) AS t FROM s_payments GROUP BY order_id),
ids AS (
    SELECT order_id FROM it UNION SELECT order_id FROM pt
)
SELECT ids.order_id,
       CAST(coalesce(it.t, 0) AS DECIMAL(22, 2)) AS items_total,
       CAST(coalesce(pt.t, 0) AS DECIMAL(22, 2)) AS payments_total,
       CAST(coalesce(pt.t, 0) - coalesce(it.t, 0) AS DECIMAL(23, 2)) AS difference,
       abs(coalesce(pt.t, 0) - coalesce(it.t, 0)) <= 0.01 AS balanced
FROM ids
LEFT JOIN it ON ids.order_id = it.order_id
LEFT JOIN pt ON ids.order_id = pt.order_id
WHERE ids.order_id IN (SELECT order_id FROM s_orders)
