-- star
SELECT CAST(CAST(md5('stg_products' || '|' || CAST(length(CAST(product_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(product_id AS VARCHAR)) AS UUID) AS VARCHAR) AS id, product_id, product_category_name, product_name_length,
       product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_products
