"""Readers and writers: Parquet tables, CSV files and delivered CSV drops."""
