-- star
, e AS (
    SELECT order_status AS status, purchase_day AS p, CAST(order_approved_at AS DATE) AS a,
           CAST(order_delivered_carrier_date AS DATE) AS h, delivered_day AS d
    FROM f_order
),
ends AS (SELECT min(least(p, a, h, d)) AS lo, max(greatest(p, a, h, d)) AS hi FROM e),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM ends),
could_open AS (
    SELECT p, d FROM e
    WHERE status NOT IN ('canceled', 'unavailable') AND NOT (status = 'delivered' AND d IS NULL)
)
SELECT day,
       (SELECT count(*) FROM e WHERE p = day) AS purchased,
       (SELECT count(*) FROM e WHERE a = day) AS approved,
       (SELECT count(*) FROM e WHERE h = day) AS handed_over,
       (SELECT count(*) FROM e WHERE d = day) AS delivered,
       (SELECT count(*) FROM could_open WHERE p <= day AND (d IS NULL OR d > day)) AS open_orders
FROM days
