"""Data sources: raw text files, Parquet tables and streaming feeds."""
