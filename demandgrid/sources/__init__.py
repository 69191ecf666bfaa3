"""Readers and writers for Parquet tables, CSV input files, submissions and persisted state."""
