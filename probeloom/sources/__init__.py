"""Readers and writers for Parquet tables, text files, scanner files and resumable outputs."""
