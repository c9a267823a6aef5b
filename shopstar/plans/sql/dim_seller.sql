-- star
SELECT CAST(CAST(md5('dim_seller' || '|' || CAST(length(CAST(seller_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(seller_id AS VARCHAR)) AS UUID) AS VARCHAR) AS seller_id, seller_id AS seller_nk, seller_zip_code_prefix AS zip_code,
       seller_city AS city, seller_state AS state, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_sellers
