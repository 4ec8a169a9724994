"""Readers: Parquet tables, landed JSON lines, search pages, CSV snapshots and JDBC."""
