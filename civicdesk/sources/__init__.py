"""Readers and writers: uploads, documents, the raw zone, Parquet tables and SQL databases."""
