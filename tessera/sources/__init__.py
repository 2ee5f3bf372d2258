"""Readers and writers: parquet tables, landed drops, CSV sheets."""
