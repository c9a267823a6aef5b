-- star
SELECT CAST(CAST(md5('dim_product' || '|' || CAST(length(CAST(product_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(product_id AS VARCHAR)) AS UUID) AS VARCHAR) AS product_id, product_id AS product_nk, product_category_name AS category_name,
       category AS category_name_english, product_name_length AS name_length, product_description_length AS description_length,
       product_photos_qty AS photos_qty, product_weight_g AS weight_g, product_length_cm AS length_cm,
       product_height_cm AS height_cm, product_width_cm AS width_cm, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM d_product
