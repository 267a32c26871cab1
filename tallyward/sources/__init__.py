"""I/O for Parquet tables, CSV files, uploaded lines and shared scratch storage."""
