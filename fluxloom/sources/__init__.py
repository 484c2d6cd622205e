"""Readers and writers for archive tables, raw files, and Parquet and CSV outputs."""
