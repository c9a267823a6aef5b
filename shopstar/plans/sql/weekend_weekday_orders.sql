-- star
, spend AS (SELECT order_id, sum(price) AS s FROM f_items GROUP BY order_id)
SELECT CAST(year(o.purchase_day) AS INTEGER) AS year,
       CASE WHEN isodow(o.purchase_day) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS weekend_indr,
       count(*) AS orders,
       CAST(coalesce(sum(spend.s), 0) AS DECIMAL(20, 2)) AS revenue
FROM f_order o LEFT JOIN spend ON o.order_id = spend.order_id
WHERE o.purchase_day IS NOT NULL
GROUP BY 1, 2
