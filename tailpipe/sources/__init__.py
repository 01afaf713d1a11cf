"""Readers and writers: parquet tables, CSV, landed lines and broker frames."""
