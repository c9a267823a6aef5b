-- star counts
SELECT t AS table_name, CAST(staged AS BIGINT) AS staged, CAST(kept - unknown - staged AS BIGINT) AS quarantined,
       CAST(total - kept + unknown AS BIGINT) AS dropped
FROM n
