-- star
SELECT CAST(CAST(md5('dim_customer' || '|' || CAST(length(CAST(customer_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(customer_id AS VARCHAR)) AS UUID) AS VARCHAR) AS customer_id, customer_id AS customer_nk, customer_unique_id,
       customer_zip_code_prefix AS zip_code, customer_city AS city, customer_state AS state,
       TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_customers
