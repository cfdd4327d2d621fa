"""Data sources: Parquet tables, and text files that are validated and parsed line by line."""
