"""Sources and sinks: CSV files, Parquet tables, exports and shared scratch storage."""
