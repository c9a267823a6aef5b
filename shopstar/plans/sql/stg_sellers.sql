-- star
SELECT CAST(CAST(md5('stg_sellers' || '|' || CAST(length(CAST(seller_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(seller_id AS VARCHAR)) AS UUID) AS VARCHAR) AS id, seller_id, seller_zip_code_prefix, seller_city, seller_state,
       TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_sellers
