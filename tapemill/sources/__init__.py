"""Readers and writers for Parquet tables, gzip and staged CSV trade files, tier files and restart-safe tables."""
