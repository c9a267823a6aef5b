-- star
, n AS (SELECT order_id, count(*) AS c FROM f_items GROUP BY order_id)
SELECT CAST(coalesce(n.c, 0) AS BIGINT) AS lines, count(*) AS orders
FROM f_order o LEFT JOIN n ON o.order_id = n.order_id
GROUP BY 1
