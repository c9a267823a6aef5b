-- star counts
SELECT t AS table_name, CAST(rows AS BIGINT) AS rows, CAST(unresolved AS BIGINT) AS unresolved FROM star
