"""I/O for Parquet tables, JSON Lines files, persistent tables and shared scratch storage."""
