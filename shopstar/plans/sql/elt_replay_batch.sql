-- star counts
SELECT t AS table_name, CAST(staged AS BIGINT) AS rows_before, CAST(staged AS BIGINT) AS rows_after,
       CAST(CASE WHEN t IN ('stg_category_translation', 'stg_geolocation') THEN staged ELSE 0 END AS BIGINT) AS touched
FROM n
UNION ALL
SELECT t, CAST(rows AS BIGINT), CAST(rows AS BIGINT), CAST(CASE WHEN t = 'fct_order' THEN rows ELSE 0 END AS BIGINT)
FROM star
