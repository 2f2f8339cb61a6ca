"""Readers and writers: raw Parquet tables, the CSV address feed, the warehouse catalog, JDBC."""
