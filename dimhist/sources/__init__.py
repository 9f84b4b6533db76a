"""Storage I/O: versioned Parquet tables and shared scratch space."""
