-- star
SELECT CAST(CAST(md5('stg_category_translation' || '|' || CAST(length(CAST(product_category_name AS VARCHAR)) AS VARCHAR) || ':' || CAST(product_category_name AS VARCHAR)) AS UUID) AS VARCHAR) AS id, product_category_name, product_category_name_english,
       TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_translation
