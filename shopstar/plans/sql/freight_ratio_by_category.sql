-- star
SELECT p.category,
       count(*) AS lines,
       CAST(sum(i.price) AS DECIMAL(20, 2)) AS price_total,
       CAST(sum(i.freight_value) AS DECIMAL(20, 2)) AS freight_total,
       CAST(sum(i.freight_value) AS DOUBLE) / nullif(CAST(sum(i.price) AS DOUBLE), 0) AS freight_ratio
FROM f_items i JOIN d_product p ON i.product_id = p.product_id
GROUP BY p.category
