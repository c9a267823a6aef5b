-- star
, daily AS (
    SELECT seller_id, CAST(shipping_limit_date AS DATE) AS day, CAST(sum(price) AS DECIMAL(20, 2)) AS day_revenue
    FROM f_items WHERE shipping_limit_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT seller_id AS seller_nk, day, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY seller_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 2)) AS running_revenue
FROM daily
