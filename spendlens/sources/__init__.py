"""Readers and writers: the parquet tables, the delivered CSV files, the star schema."""
