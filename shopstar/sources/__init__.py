"""Sources and sinks: Parquet tables, CSV extracts and JDBC reads."""
