"""Readers and writers: stored Parquet tables and inbound JSON records."""
