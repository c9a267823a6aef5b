-- star
SELECT CAST(CAST(md5('stg_customers' || '|' || CAST(length(CAST(customer_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(customer_id AS VARCHAR)) AS UUID) AS VARCHAR) AS id, customer_id, customer_unique_id, customer_zip_code_prefix,
       customer_city, customer_state, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_customers
