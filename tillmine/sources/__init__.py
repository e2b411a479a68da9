"""Data sources and sinks: Parquet tables, CSV files, uploads and the store."""
