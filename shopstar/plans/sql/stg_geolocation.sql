-- star
SELECT CAST(CAST(md5('stg_geolocation' || '|' || CAST(length(CAST(geolocation_zip_code_prefix AS VARCHAR)) AS VARCHAR) || ':' || CAST(geolocation_zip_code_prefix AS VARCHAR)) AS UUID) AS VARCHAR) AS id, geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state, TIMESTAMP '2024-01-01 00:00:00' AS created_at, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM s_geolocation
