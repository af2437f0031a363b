"""Data I/O: explicit schemas, Parquet and CSV files, versioned tables and scratch storage."""
