-- star
, rev AS (
    SELECT p.category, i.seller_id, CAST(sum(i.price) AS DECIMAL(20, 2)) AS revenue
    FROM f_items i JOIN d_product p ON i.product_id = p.product_id
    GROUP BY p.category, i.seller_id
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM rev
)
SELECT category, seller_id AS seller_nk, revenue, rank FROM ranked WHERE rank <= 3
