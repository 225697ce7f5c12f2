"""Readers and writers: Parquet tables, JDBC, JSON Lines and atomically published snapshots."""
