"""Jobs over a data folder: each function takes ``(spark, folder)`` and
returns the result table, reading the folder's Parquet tables."""
